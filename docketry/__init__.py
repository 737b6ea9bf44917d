"""Operational and compliance reporting over document-workflow extracts, on Spark.

``docketry.jobs`` exports the runnable jobs. They are built in ``plans`` and ``streaming`` from the
DataFrame ``operators``, the column ``functions`` and the readers and writers in ``sources``.
"""

__version__ = "0.1.0"

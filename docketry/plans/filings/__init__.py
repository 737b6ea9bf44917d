"""Accounting filings: whether each legal entity confirmed its yearly reserve statement on time."""

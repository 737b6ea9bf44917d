"""Text templates for licence detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Licence text to match and the ``label`` to assign. Square brackets mark the required key phrases."""

    label: str
    wording: str
    # Score of a full match, from 0 to 1.
    confidence: float = 1.0


# Licence family names. A name alone is weaker evidence than a notice, so confidence is lower.
FAMILY_NAMES = (
    LicenseTemplate("gpl", "[GNU General Public License]", 0.5),
    LicenseTemplate("apache", "[Apache License]", 0.5),
    LicenseTemplate("cc-by", "[CC BY]", 0.5),
    LicenseTemplate("mit", "[MIT License]", 0.5),
)

# Excerpts from the standard notices and texts of common licences, mostly labelled with SPDX identifiers.
NOTICES = (
    LicenseTemplate(
        "agpl", "under the terms of the [GNU Affero General Public License]"
    ),
    LicenseTemplate("apache-2.0", "Licensed under the [Apache License], Version [2.0]"),
    LicenseTemplate(
        "bsd",
        "[Redistribution] and [use] in source and [binary forms], with or without modification",
    ),
    LicenseTemplate(
        "bsl-1.0", "Distributed under the [Boost Software License], Version 1.0"
    ),
    LicenseTemplate("cc-by", "licensed under a [Creative Commons Attribution]"),
    LicenseTemplate("cc-by-nc", "Licensed under [CC BY-NC]"),
    LicenseTemplate(
        "cc-by-nc", "licensed under a [Creative Commons Attribution-NonCommercial]"
    ),
    LicenseTemplate("cc-by-nd", "Licensed under [CC BY-ND]"),
    LicenseTemplate(
        "cc-by-nd", "licensed under a [Creative Commons Attribution-NoDerivatives]"
    ),
    LicenseTemplate("cc-by-sa", "Licensed under [CC BY-SA]"),
    LicenseTemplate(
        "cc-by-sa", "licensed under a [Creative Commons Attribution-ShareAlike]"
    ),
    LicenseTemplate(
        "epl", "made available under the terms of the [Eclipse Public License]"
    ),
    LicenseTemplate(
        "gpl-2.0", "licensed under the [GNU General Public License, version 2]"
    ),
    LicenseTemplate(
        "gpl-3.0", "licensed under the [GNU General Public License, version 3]"
    ),
    LicenseTemplate(
        "gpl",
        "under the terms of the [GNU General Public License] as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "isc",
        "[Permission] to [use, copy, modify], and/or [distribute] this software for any [purpose]",
    ),
    LicenseTemplate(
        "lgpl", "under the terms of the [GNU Lesser General Public License]"
    ),
    LicenseTemplate("mit", "Released [under] the [MIT License]"),
    LicenseTemplate(
        "mit",
        "[Permission] is [hereby granted], free of charge, to any [person obtaining] a copy",
    ),
    LicenseTemplate("mpl", "subject to the terms of the [Mozilla Public License]"),
    LicenseTemplate("proprietary", "[All rights reserved]", 0.5),
    LicenseTemplate(
        "unlicense",
        "This is free and [unencumbered software] released into the [public domain]",
    ),
    LicenseTemplate(
        "zlib",
        "The [origin] of this software must not be [misrepresented]; you must not claim",
    ),
)

# Common words that are indexed only when part of a key phrase.
STOP_WORDS = frozenset(
    "a and any as be by for in is not of or the this to with".split()
)

"""Sentence patterns for common licence notices, and rules that map sentence sequences to licences."""

from typing import NamedTuple

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"

# Matches "under" in a licence grant. The lookbehind excludes negations such as "not licensed under".
_UNDER_PATTERN = (
    r"(?<! not [a-z ]{0,24})under (the terms (and conditions )?of )?(the |an? )?"
)
_LICENSE_PREFIX = (
    rf"({_UNDER_PATTERN}|spdx license identifier (\w+ ){{0,12}}?|^ license )"
)
_VERSION = (
    r"( as published by the free software foundation)?( either)? ?(version |v ?)?"
)
_GPL = rf"{_LICENSE_PREFIX}(gnu )?(general public license|gpl)"
_LGPL = rf"{_LICENSE_PREFIX}(gnu )?((lesser|library) general public license|lgpl)"
_CC_BY = rf"{_LICENSE_PREFIX}(cc by|creative commons attribution)"
_NC = "(nc|non ?commercial)"
_SA = "(sa|share ?alike)"
_ND = r"(nd|no ?deriv\w*)"

# Matched on whole words in a normalised sentence: lowercased, with each non-alphanumeric run collapsed to a space.
SENTENCE_PATTERNS = {
    "copyright": r"copyright (c )?\d{4}",
    "reserved": "all rights reserved",
    "as_is": r"(provided|distributed) (\w+ ){0,8}as is",
    "no_liability": "in no event (shall|will)",
    "mit_name": rf"{_LICENSE_PREFIX}(mit|expat)(?= license| $| or | and )",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": "copyright notice and this permission notice (including the next paragraph )?shall be included",
    "isc_name": f"{_LICENSE_PREFIX}isc",
    "isc_grant": "permission to use copy modify and( or)? distribute this software for any purpose with or without fee",
    "bsd_2_name": f"{_LICENSE_PREFIX}(bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd_3_name": f"{_LICENSE_PREFIX}(bsd 3 clause|3 clause bsd|(new|modified|revised) bsd)",
    "bsd_grant": "redistribution and use in source and binary forms",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "to endorse or promote products derived from this software",
    "zlib_name": f"{_LICENSE_PREFIX}zlib",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "boost_name": f"{_LICENSE_PREFIX}(boost software license|bsl 1 0)",
    "apache_2_name": f"{_LICENSE_PREFIX}apache( software)?( license)?{_VERSION}2",
    "mpl_2_name": f"({_LICENSE_PREFIX}|subject to the terms of the )(mozilla public license|mpl){_VERSION}2",
    "epl_2_name": f"{_LICENSE_PREFIX}(eclipse public license|epl){_VERSION}2",
    "agpl_3_name": f"{_LICENSE_PREFIX}(gnu )?(affero general public license|agpl){_VERSION}3",
    "lgpl_2_1_name": f"{_LGPL}{_VERSION}2 1",
    "lgpl_3_name": f"{_LGPL}{_VERSION}3",
    "gpl_2_name": f"{_GPL}{_VERSION}2",
    "gpl_3_name": f"{_GPL}{_VERSION}3",
    "gpl_name": rf"{_GPL}(?!{_VERSION}[23] )",
    "or_later": "or (at your option )?(any )?later",
    "gfdl_name": f"{_LICENSE_PREFIX}(gnu free documentation license|gfdl)",
    "cc_by_name": f"{_CC_BY}(?! ({_NC}|{_SA}|{_ND}) )",
    "cc_by_sa_name": f"{_CC_BY} {_SA}",
    "cc_by_nd_name": f"{_CC_BY} {_ND}",
    "cc_by_nc_name": f"{_CC_BY} {_NC}(?! ({_SA}|{_ND}) )",
    "cc_by_nc_sa_name": f"{_CC_BY} {_NC} {_SA}",
    "cc_by_nc_nd_name": f"{_CC_BY} {_NC} {_ND}",
    "cc0_name": f"{_LICENSE_PREFIX}(cc0|creative commons zero)",
    "unlicense_grant": "free and unencumbered software released into the public domain",
}

# Prefilter: only sentences containing one of these keywords are matched against the patterns.
LICENSE_KEYWORDS = (
    "licen",
    "right",
    "permission",
    "redistribution",
    "software",
    "warrant",
    "liable",
    "gpl",
    "gfdl",
    "bsd",
    "apache",
    "under mit",
    "cc by",
    "cc-by",
    "cc0",
    "creative",
)


class LicenseRule(NamedTuple):
    """A rule that matches when ``sentences`` appear in order, separated only by other legal sentences."""

    license: str
    category: str
    sentences: tuple[str, ...]


# Licences are named by SPDX identifier. A rule consumes the sentences it matches, so more specific rules come first.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        PERMISSIVE,
        ("bsd_grant", "bsd_source", "bsd_binary", "bsd_advertising"),
    ),
    LicenseRule(
        "BSD-3-Clause",
        PERMISSIVE,
        ("bsd_grant", "bsd_source", "bsd_binary", "bsd_endorsement"),
    ),
    LicenseRule("BSD-2-Clause", PERMISSIVE, ("bsd_grant", "bsd_source", "bsd_binary")),
    LicenseRule("MIT", PERMISSIVE, ("mit_grant", "mit_condition")),
    LicenseRule("MIT-0", PERMISSIVE, ("mit_grant", "as_is", "no_liability")),
    LicenseRule("ISC", PERMISSIVE, ("isc_grant", "as_is")),
    LicenseRule("Zlib", PERMISSIVE, ("zlib_grant", "zlib_origin")),
    LicenseRule("AGPL-3.0-or-later", COPYLEFT, ("agpl_3_name", "or_later")),
    LicenseRule("LGPL-3.0-or-later", COPYLEFT, ("lgpl_3_name", "or_later")),
    LicenseRule("LGPL-2.1-or-later", COPYLEFT, ("lgpl_2_1_name", "or_later")),
    LicenseRule("GPL-3.0-or-later", COPYLEFT, ("gpl_3_name", "or_later")),
    LicenseRule("GPL-2.0-or-later", COPYLEFT, ("gpl_2_name", "or_later")),
    LicenseRule("AGPL-3.0-only", COPYLEFT, ("agpl_3_name",)),
    LicenseRule("LGPL-3.0-only", COPYLEFT, ("lgpl_3_name",)),
    LicenseRule("LGPL-2.1-only", COPYLEFT, ("lgpl_2_1_name",)),
    LicenseRule("GPL-3.0-only", COPYLEFT, ("gpl_3_name",)),
    LicenseRule("GPL-2.0-only", COPYLEFT, ("gpl_2_name",)),
    LicenseRule("GPL-1.0-or-later", COPYLEFT, ("gpl_name",)),
    LicenseRule("GFDL-1.1-or-later", COPYLEFT, ("gfdl_name",)),
    LicenseRule("MPL-2.0", COPYLEFT, ("mpl_2_name",)),
    LicenseRule("EPL-2.0", COPYLEFT, ("epl_2_name",)),
    LicenseRule("Apache-2.0", PERMISSIVE, ("apache_2_name",)),
    LicenseRule("MIT", PERMISSIVE, ("mit_name",)),
    LicenseRule("ISC", PERMISSIVE, ("isc_name",)),
    LicenseRule("BSD-3-Clause", PERMISSIVE, ("bsd_3_name",)),
    LicenseRule("BSD-2-Clause", PERMISSIVE, ("bsd_2_name",)),
    LicenseRule("Zlib", PERMISSIVE, ("zlib_name",)),
    LicenseRule("BSL-1.0", PERMISSIVE, ("boost_name",)),
    LicenseRule("Unlicense", PERMISSIVE, ("unlicense_grant",)),
    LicenseRule("CC0-1.0", PERMISSIVE, ("cc0_name",)),
    LicenseRule("CC-BY", PERMISSIVE, ("cc_by_name",)),
    LicenseRule("CC-BY-SA", COPYLEFT, ("cc_by_sa_name",)),
    LicenseRule("CC-BY-ND", RESTRICTED, ("cc_by_nd_name",)),
    LicenseRule("CC-BY-NC", RESTRICTED, ("cc_by_nc_name",)),
    LicenseRule("CC-BY-NC-SA", RESTRICTED, ("cc_by_nc_sa_name",)),
    LicenseRule("CC-BY-NC-ND", RESTRICTED, ("cc_by_nc_nd_name",)),
    LicenseRule("All-Rights-Reserved", RESTRICTED, ("reserved",)),
)

# Notices start with these sentences, so a rule also consumes any that directly precede its first sentence.
PREAMBLE = ("copyright", "reserved")

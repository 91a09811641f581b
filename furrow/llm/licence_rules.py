"""Patterns for known licence sentences, and rules that map sentence sequences to licences.

Patterns are based on the official licence texts and standard notices. Names are SPDX identifiers,
except for "Public-Domain", "All-Rights-Reserved" and unversioned GNU licences.
"""

# Prefilter: only sentences that contain one of these keywords are treated as licence-related.
KEYWORDS = (
    "licen",
    "copyright",
    "reserved",
    "redistribut",
    "warrant",
    "permission",
    "liable",
    "public domain",
    "creative commons",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
    "gfdl",
)

_GRANT = (
    "(?<!not )(?:licensed|released|distributed|available|published) under "
    "(?:the terms of )?(?:the |an? )?"
)
_GNU_NAMES = {
    "GPL": "gnu general public license|(?:gnu )?gpl",
    "LGPL": "gnu (?:lesser|library) general public license|(?:gnu )?lgpl",
    "AGPL": "gnu affero general public license|(?:gnu )?agpl",
    "GFDL": "gnu free documentation license|gfdl",
}
_GNU_GRANT = f"(?:{_GRANT}|modify (?:it|this document) under the terms of the )"
_GNU_VERSION = r"(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?(\d)"
_OR_LATER_PATTERN = r".*\b(?:any|or) later\b"
_CC_GRANT = f"{_GRANT}(?:cc|creative commons) "
_CC_TERMS = {
    "BY-NC-SA": "by nc sa|attribution non ?commercial share ?alike",
    "BY-NC-ND": "by nc nd|attribution non ?commercial no ?deriv(?:ative)?s",
    "BY-NC": "by nc|attribution non ?commercial",
    "BY-ND": "by nd|attribution no ?deriv(?:ative)?s",
    "BY-SA": "by sa|attribution share ?alike",
    "BY": "by|attribution",
}

# Maps each sentence identifier to a regex to search for in a normalised sentence. The first match
# wins. An identifier may have a value after "=", where $1 and $2 refer to the capture groups.
SENTENCE_PATTERNS = {
    **{
        f"gnu_grant={family}{suffix}": f"{_GNU_GRANT}(?:{name_pattern}){version_pattern}"
        for family, name_pattern in _GNU_NAMES.items()
        for suffix, version_pattern in {
            "-$1.$2-or-later": rf"{_GNU_VERSION} (\d){_OR_LATER_PATTERN}",
            "-$1.0-or-later": _GNU_VERSION + _OR_LATER_PATTERN,
            "-$1.$2-only": rf"{_GNU_VERSION} (\d)",
            "-$1.0-only": _GNU_VERSION,
            "": "",
        }.items()
    },
    "gnu_hope": "is distributed in the hope that it will be useful but without any warranty",
    "gnu_details": r"see the gnu (?:\w+ )?general public license for more details",
    "gnu_copy": r"you should have received a copy of the gnu (?:\w+ )?general public license",
    "apache_grant=$1.$2": rf"{_GRANT}apache (?:software )?(?:license )?(?:version |v ?)?(\d) (\d)",
    "apache_copy": "you may obtain a copy of the license at",
    "apache_as_is": "software distributed under the license is distributed on an as is basis",
    "apache_details": "see the license for the specific language governing permissions",
    "mozilla_grant=$1.$2": (
        rf"(?:{_GRANT}|subject to the terms of the )mozilla public license (?:version|v) (\d) (\d)"
    ),
    "mit_grant": f"{_GRANT}mit",
    "mit_permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice shall be included in all",
    "isc_permission": (
        "permission to use copy modify and (?:or )?distribute this software for any purpose"
        " with or without fee is hereby granted provided that"
    ),
    "bsd_grant=$1": rf"{_GRANT}(?:bsd |(?=\d clause bsd))([234]) clause",
    "bsd_permission": "redistribution and use in source and binary forms with or without",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_endorse": "to endorse or promote products derived from this software without",
    **{
        f"commons_grant={terms}-$1.$2": rf"{_CC_GRANT}(?:{terms_pattern}) (?:license )?(\d) (\d)"
        for terms, terms_pattern in _CC_TERMS.items()
    },
    "commons_zero": f"{_GRANT}(?:cc0|creative commons zero)",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "public_domain": "(?<!not )(?:is in|released into|dedicated to|placed in) the public domain",
    "as_is": "software is provided (?:by .{1,100} )?as is",
    "no_liability": "in no event shall .{1,200} be liable for any",
    "rights_reserved": "all rights reserved",
    "copyright": r"copyright (?:c )?\d{4}",
}

# Each rule pairs a licence with identifiers that must appear consecutively. "?" marks one as
# optional, "=" captures its value, and $1 refers to that value. Rules are applied in order and
# consume the sentences they match, so more specific rules come first.
RULES = [
    (
        "BSD-3-Clause",
        "rights_reserved? bsd_permission bsd_source bsd_binary bsd_endorse as_is",
    ),
    ("BSD-2-Clause", "rights_reserved? bsd_permission bsd_source bsd_binary as_is"),
    ("BSD-$1-Clause", "rights_reserved? bsd_grant="),
    ("MIT", "rights_reserved? mit_permission mit_notice as_is"),
    ("MIT-0", "rights_reserved? mit_permission as_is"),
    ("MIT", "rights_reserved? mit_grant"),
    ("ISC", "rights_reserved? isc_permission as_is"),
    (
        "Apache-$1",
        "rights_reserved? apache_grant= apache_copy? apache_as_is? apache_details?",
    ),
    ("$1", "rights_reserved? gnu_grant= gnu_hope? gnu_details? gnu_copy?"),
    ("MPL-$1", "rights_reserved? mozilla_grant="),
    ("CC-$1", "commons_grant="),
    ("CC0-1.0", "commons_zero"),
    ("Unlicense", "unlicense"),
    ("Public-Domain", "public_domain"),
    ("All-Rights-Reserved", "rights_reserved"),
]

"""Signature rules for licence statements: what each licence is called, and how statements name it.

Patterns match words in lower case with one space between them; digits of a version are words of
their own ("2.0" is "2 0"). A rule is tried only on texts that hold one of its keywords as a whole word, so
every form that its pattern accepts has to hold one. "license" stands for "licence" too.
"""

from __future__ import annotations

import re

#: label, keywords with spaces between them, names as a pattern, identifier used in machine-readable tags.
LICENCES = [
    ("apache-2.0", "apache", "apache( software)?( license)?( version)?( 2( 0)?)?", "apache 2 0"),
    ("apache-1.1", "apache", "apache( software)? license( version)? 1 1", "apache 1 1"),
    ("mit", "mit", "(mit|mit x11|x11 mit)", "mit"),
    ("mit-0", "mit", "mit no attribution", "mit 0"),
    ("x11", "x11", "x11", "x11"),
    ("isc", "isc", "isc", "isc"),
    ("bsd-2-clause", "bsd", "((simplified|freebsd|2 clause|two clause) bsd|bsd 2 clause)", "bsd 2 clause"),
    ("bsd-3-clause", "bsd", "((new|modified|revised|3 clause|three clause) bsd|bsd 3 clause)", "bsd 3 clause"),
    ("bsd-4-clause", "bsd", "((original|old|4 clause|four clause) bsd|bsd 4 clause)", "bsd 4 clause"),
    ("bsd", "bsd", "bsd( style)?", "bsd"),
    ("gpl-2.0", "gpl gplv2 gpl2", "gpl ?v?2( 0)?", "gpl 2 0( only| or later)?"),
    ("gpl-3.0", "gpl gplv3 gpl3", "gpl ?v?3( 0)?", "gpl 3 0( only| or later)?"),
    ("gpl-2.0", "general", "(gnu )?general public license( as published by the free software foundation)?( either)? version 2( 0)?", "gpl 2"),
    ("gpl-3.0", "general", "(gnu )?general public license( as published by the free software foundation)?( either)? version 3( 0)?", "gpl 3"),
    ("lgpl-2.1", "lesser", "(gnu )?lesser general public license version 2 1", "lgpl 2 1( only| or later)?"),
    ("lgpl-3.0", "lesser", "(gnu )?lesser general public license version 3( 0)?", "lgpl 3 0( only| or later)?"),
    ("lgpl", "lesser", "(gnu )?lesser general public license", "lgpl"),
    ("lgpl-2.0", "library", "(gnu )?library general public license( version 2( 0)?)?", "lgpl 2 0( only| or later)?"),
    ("agpl-3.0", "affero", "(gnu )?affero general public license( version 3( 0)?)?", "agpl 3 0( only| or later)?"),
    ("mpl-1.1", "mozilla", "mozilla public license( version)? 1 1", "mpl 1 1"),
    ("mpl-2.0", "mozilla", "mozilla public license( version)?( 2 0)?", "mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse public license( version| v)? 1 0", "epl 1 0"),
    ("epl-2.0", "eclipse", "eclipse public license( version| v)?( 2 0)?", "epl 2 0"),
    ("edl-1.0", "eclipse", "eclipse distribution license( version| v)?( 1 0)?", "edl 1 0"),
    ("cddl-1.0", "cddl", "cddl( version)?( 1 0)?", "cddl 1 0"),
    ("cddl-1.0", "common", "common development and distribution license( version)?( 1 0)?", "cddl"),
    ("cpl-1.0", "common", "common public license( version)?( 1 0)?", "cpl 1 0"),
    ("eupl-1.2", "european", "european union public license( version| v)?( 1 2)?", "eupl 1 2"),
    ("artistic-2.0", "artistic", "artistic license( version)?( 2 0)?", "artistic 2 0"),
    ("artistic-1.0", "artistic", "artistic license( version)? 1 0", "artistic 1 0"),
    ("zlib", "zlib", "zlib( libpng)?", "zlib"),
    ("bsl-1.0", "boost", "boost software license( version)?( 1 0)?", "bsl 1 0"),
    ("busl-1.1", "business", "business source license( version)?( 1 1)?", "busl 1 1"),
    ("unlicense", "unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl( version 2)?", "wtfpl"),
    ("python-2.0", "python", "python( software foundation)? license( version)?( 2)?", "(python|psf) 2 0"),
    ("postgresql", "postgresql", "postgresql", "postgresql"),
    ("openssl", "openssl", "openssl( ssleay)?", "openssl"),
    ("php-3.01", "php", "php license( version)?( 3 01)?", "php 3 01"),
    ("ruby", "ruby", "ruby", "ruby"),
    ("ofl-1.1", "sil", "sil open font license( version)?( 1 1)?", "ofl 1 1"),
    ("ms-pl", "microsoft", "microsoft public license", "ms pl"),
    ("ms-rl", "microsoft", "microsoft reciprocal license", "ms rl"),
    ("odbl-1.0", "database", "open (data commons open )?database license( version| v)?( 1 0)?", "odbl 1 0"),
    ("gfdl-1.3", "documentation", "(gnu )?free documentation license( version)?( 1 3)?", "gfdl 1 3( only| or later)?"),
    ("ncsa", "illinois", "university of illinois( ncsa)?( open source)?", "ncsa"),
    ("afl-3.0", "academic", "academic free license( version| v)?( 3 0)?", "afl 3 0"),
    ("osl-3.0", "open", "open software license( version| v)?( 3 0)?", "osl 3 0"),
    ("osl-3.0", "osl", "osl( version| v)?( 3 0)?", "osl 3 0"),
    ("cecill-2.1", "cecill", "cecill( version)?( 2 1)?", "cecill 2 1"),
    ("sspl-1.0", "server", "server side public license( version| v)?( 1)?", "sspl 1 0"),
]

#: Parts of the Creative Commons licences: short form, and the words for it.
COMMONS = [
    ("by", "attribution"),
    ("by-sa", "attribution share ?alike"),
    ("by-nc", "attribution non ?commercial"),
    ("by-nd", "attribution no ?deriv(ative)?s?( works)?"),
    ("by-nc-sa", "attribution non ?commercial share ?alike"),
    ("by-nc-nd", "attribution non ?commercial no ?deriv(ative)?s?( works)?"),
]
#: Versions of them, as words.
COMMONS_VERSIONS = ["1 0", "2 0", "2 5", "3 0", "4 0"]

#: Statements about rights that name no licence: label, keyword, pattern.
NOTICES = [
    ("public-domain", "domain", "(dedicated to|released into|placed in|in) the public domain"),
    ("cc0-1.0", "cc0", "(cc0|cc0 1 0( universal)?)"),
    ("proprietary", "proprietary", "proprietary and confidential"),
    ("proprietary", "unauthorized", "unauthorized (copying|use|distribution|reproduction)( of this (file|work|document))?( via any medium)? is( strictly)? prohibited"),
    ("copyright", "copyright", "copyright( c)?( 19[0-9]{2}| 20[0-9]{2})+"),
    ("no-warranty", "warranty", "without warranty of any kind"),
    ("no-warranty", "warranties", "without warranties or conditions of any kind"),
    ("permissive", "permission", "permission is hereby granted free of charge"),
    ("permissive", "redistribution", "redistribution and use in source and binary forms( with or without modification)?( are permitted)?"),
]

#: Phrases whose every place counts, whatever the other rules find: label, keyword, words.
PHRASES = [("cc-by", "cc", "cc by"), ("gpl", "general", "general public license"), ("reserved", "reserved", "all rights reserved")]

#: Certainty of a detection by the priority of its rule: notice, mere name, statement, machine-readable tag.
CERTAINTY = [0.4, 0.6, 0.9, 1.0]


def names_itself(pattern: str) -> bool:
    """True if every form of a name holds the word "license", so that the name alone is a statement."""
    needed, before = pattern, None
    while needed != before:
        needed, before = re.sub(r"\([^()]*\)\?", "", needed), needed
    return "license" in needed


def rules() -> list[tuple[str, str, int, str]]:
    """(label, keywords, priority, pattern) of all rules, in the order that settles ties."""
    found = []
    grant = "(licensed|released|distributed|available|published|provided|offered) under( the)?( terms of)?( the)?( conditions of the)?"
    for label, keyword, names, tag in LICENCES:
        found += [
            (label, "spdx", 3, f"spdx license identifier {tag}"),
            (label, keyword, 2, f"{grant} {names}( license)?"),
            (label, keyword, 2, f"license( is)?( the)? {names}"),
            (label, keyword, 1, names if names_itself(names) else f"{names} license"),
        ]
    for short, long in COMMONS:
        words = short.replace("-", " ")
        for version in COMMONS_VERSIONS:
            label = f"cc-{short}-{version.replace(' ', '.')}"
            found += [
                (label, "spdx", 3, f"spdx license identifier cc {words} {version}"),
                (label, "cc", 2, f"({grant} )?cc {words} {version}"),
                (label, "commons", 2, f"({grant} )?(a )?creative commons {long} {version}( international| unported| generic)?( license)?"),
            ]
    found += [(label, keyword, 0, pattern) for label, keyword, pattern in NOTICES]
    return [(label, keyword, priority, re.sub(r"\blicense\b", "licen[cs]e", pattern)) for label, keyword, priority, pattern in found]

"""Rules for detecting licenses and other usage terms in text.

A signature is a regular expression over normalized text: lowercase words joined by single spaces,
without punctuation, so "Version 2.0" becomes "version 2 0". Three conventions keep the table short:

* The single uppercase word is the keyword. Every match contains it, so the rule runs only on texts
  that contain it.
* "license" also matches "licence".
* " ..." skips up to eight words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

# Rule priorities, from a weak hint to an explicit denial, and the label confidence for each.
HINT, NAME, GRANT, BODY, TAG, DENIAL = range(6)
CONFIDENCE = (0.3, 0.6, 0.9, 0.95, 0.99, 0.0)


class Rule(NamedTuple):
    """A detection rule. Unlabelled rules only suppress others; ``base`` rules always apply."""

    label: str | None
    priority: int
    keyword: str
    pattern: str
    base: bool = False


def build_rule(label: str | None, priority: int, signature: str) -> Rule:
    """Expand a signature into a rule. Raises ``ValueError`` unless it has exactly one keyword."""
    keywords = re.findall(r"\b[0-9]*[A-Z][A-Z0-9]*\b", signature)
    if len(keywords) != 1:
        raise ValueError(f"A signature needs one word in capitals: {signature}")
    pattern = re.sub(r"\blicense\b", "licen[sc]e", signature).lower()
    pattern = pattern.replace(" ...", "(?: [^ ]+){0,8}?")
    return Rule(label, priority, keywords[0].lower(), pattern)


# Exact matches of these phrases always count, regardless of other rules matching the same span.
BASE_PHRASES = {
    "mit": "under the MIT license",
    "apache-2": "APACHE license version 2",
    "cc-by-nc": "cc by NC",
}

LICENSED_UNDER_PATTERN = (
    "(licensed|released|distributed|available|published|provided|offered) under"
    "( the terms( and conditions)? of)?( the| an?)?"
)
VERSION_PATTERN = "(version |ver |v ?)?"
GPL = "general public license"

SIGNATURES: dict[str | None, list[tuple[int, str]]] = {
    "mit": [
        (GRANT, f"{LICENSED_UNDER_PATTERN} MIT( style| x11)?( license)?"),
        (GRANT, "governed by (the|an?) MIT( style)? license"),
        (NAME, "MIT (license|licensed|lizenz)"),
        (NAME, "(license|licencia|licenza|lizenz) MIT"),
        (NAME, "EXPAT license"),
        (
            BODY,
            "permission is HEREBY granted free of charge to any person obtaining a copy",
        ),
        (
            BODY,
            "shall be included in all copies or SUBSTANTIAL portions of the software",
        ),
    ],
    "mit-0": [
        (GRANT, f"({LICENSED_UNDER_PATTERN} )?MIT (no attribution|0)( license)?")
    ],
    "x11": [
        (NAME, "X11 license"),
        (BODY, "the name of the x CONSORTIUM shall not be used in advertising"),
    ],
    "apache-2": [
        (
            GRANT,
            f"{LICENSED_UNDER_PATTERN} APACHE( software)?( license)? {VERSION_PATTERN}2( 0)?( license)?",
        ),
        (NAME, f"APACHE( software)? (license|lizenz) {VERSION_PATTERN}2( 0)?"),
        (NAME, f"APACHE {VERSION_PATTERN}2( 0)? (license|licensed)"),
        (NAME, f"(license|licencia|lizenz) APACHE {VERSION_PATTERN}2( 0)?"),
        (GRANT, "APACHE org licenses license 2 0"),
        (
            BODY,
            "licensed to the APACHE software foundation asf under one or more contributor",
        ),
        (BODY, "on an as is basis without WARRANTIES or conditions of any kind"),
    ],
    "apache-1": [
        (NAME, f"APACHE( software)? license {VERSION_PATTERN}1 [01]"),
        (BODY, "products derived from this software may not be called APACHE"),
    ],
    "bsd": [
        (GRANT, f"{LICENSED_UNDER_PATTERN} BSD( style| like)? license"),
        (GRANT, "governed by (the|a) BSD( style)? license"),
        (NAME, "BSD( style)? (license|licensed|lizenz)"),
        (
            BODY,
            "REDISTRIBUTION and use in source and binary forms with or without modification",
        ),
    ],
    "bsd-2-clause": [
        (NAME, "BSD (2|two) clause( simplified)?( license)?"),
        (GRANT, "((2|two) clause|simplified) BSD( license)?"),
        (NAME, "FREEBSD license"),
    ],
    "bsd-3-clause": [
        (NAME, "BSD (3|three) clause( license)?"),
        (GRANT, "((3|three) clause|new|modified|revised) BSD license"),
        (
            BODY,
            "neither the name of ... nor the names of its contributors may be used to ENDORSE",
        ),
    ],
    "bsd-4-clause": [
        (NAME, "BSD (4|four) clause( license)?"),
        (GRANT, "((4|four) clause|original) BSD license"),
        (BODY, "all ADVERTISING materials mentioning features or use of this software"),
    ],
    "0bsd": [
        (NAME, "0BSD"),
        (NAME, "zero clause BSD( license)?"),
        (NAME, "BSD zero clause"),
    ],
    "isc": [
        (GRANT, f"{LICENSED_UNDER_PATTERN} ISC( license)?"),
        (NAME, "ISC license"),
        (
            BODY,
            "distribute this software for any purpose with or without fee is HEREBY granted",
        ),
    ],
    "zlib": [
        (NAME, "ZLIB( libpng)? license"),
        (BODY, "the origin of this software must not be MISREPRESENTED"),
        (BODY, "altered source versions must be PLAINLY marked as such"),
    ],
    "boost-1": [
        (GRANT, f"({LICENSED_UNDER_PATTERN} )?BOOST software license"),
        (GRANT, "BOOST org license 1 0 txt"),
    ],
    "gpl": [
        (GRANT, f"{LICENSED_UNDER_PATTERN} GNU {GPL}"),
        (GRANT, f"{LICENSED_UNDER_PATTERN} (gnu )?GPL"),
        (NAME, f"GNU ({GPL}|public license|gpl)"),
        (NAME, "GPL (license|licensed)"),
        (NAME, "(licence publique générale|licencia pública general( de)?) GNU"),
        (GRANT, "GNU org (licenses|copyleft) gpl"),
    ],
    "lgpl": [
        (GRANT, f"{LICENSED_UNDER_PATTERN} GNU (lesser|library) {GPL}"),
        (GRANT, f"{LICENSED_UNDER_PATTERN} (gnu )?LGPL"),
        (NAME, f"GNU ((lesser|library) {GPL}|lgpl)"),
        (GRANT, "GNU org (licenses|copyleft) (lgpl|lesser)"),
    ],
    "agpl": [
        (GRANT, f"{LICENSED_UNDER_PATTERN} (gnu )?AFFERO {GPL}"),
        (GRANT, f"{LICENSED_UNDER_PATTERN} (gnu )?AGPL"),
        (NAME, f"AFFERO ({GPL}|gpl)"),
        (GRANT, "GNU org licenses agpl"),
    ],
    "gfdl": [
        (GRANT, f"({LICENSED_UNDER_PATTERN} )?GNU free documentation license"),
        (NAME, "GFDL"),
        (BODY, "with no INVARIANT sections no front cover texts"),
    ],
    "classpath-exception": [(GRANT, "with (the )?(gnu )?CLASSPATH exception")],
    "gcc-exception": [(GRANT, "GCC runtime library exception")],
    "llvm-exception": [(GRANT, "with LLVM exceptions?")],
    "mpl": [(NAME, "MOZILLA public license"), (GRANT, f"{LICENSED_UNDER_PATTERN} MPL")],
    "mpl-2": [
        (BODY, "if a copy of the MPL was not distributed with this file"),
        (BODY, "this source code form is INCOMPATIBLE with secondary licenses"),
    ],
    "epl": [(NAME, "ECLIPSE public license"), (GRANT, "ECLIPSE org legal epl")],
    "edl": [(NAME, "ECLIPSE distribution license")],
    "cddl": [(NAME, "common development and DISTRIBUTION license"), (NAME, "CDDL")],
    "cpl": [(NAME, "COMMON public license")],
    "cpal": [(NAME, "common public ATTRIBUTION license")],
    "eupl": [
        (NAME, "european UNION public license"),
        (GRANT, f"({LICENSED_UNDER_PATTERN} )?EUPL"),
    ],
    "cecill": [
        (NAME, "CECILL( [bc])?"),
        (BODY, "under french law and ABIDING by the rules"),
    ],
    "artistic": [
        (NAME, "ARTISTIC license"),
        (
            GRANT,
            "under the same terms as (the )?PERL( 5)?( programming language system)? itself",
        ),
    ],
    "afl": [(NAME, "ACADEMIC free license")],
    "osl": [(NAME, "open SOFTWARE license")],
    "ecl": [(NAME, "EDUCATIONAL community license")],
    "ms-pl": [(NAME, "MICROSOFT (public|permissive) license")],
    "ms-rl": [(NAME, "microsoft RECIPROCAL license")],
    "apsl": [(NAME, "APPLE public source license")],
    "ipl": [(NAME, "IBM public license")],
    "npl": [(NAME, "NETSCAPE public license")],
    "ncsa": [(NAME, "NCSA open source license")],
    "nasa": [(NAME, "NASA open source agreement")],
    "upl": [(NAME, "universal PERMISSIVE license")],
    "mulan": [(NAME, "MULAN (psl|permissive software license)")],
    "blue-oak": [
        (NAME, "blue OAK model license"),
        (GRANT, "BLUEOAKCOUNCIL org license"),
    ],
    "python": [(NAME, "PYTHON software foundation license"), (NAME, "PSF license")],
    "php": [(NAME, "PHP license"), (GRANT, "PHP net license")],
    "ruby": [(NAME, "RUBY( s)? license"), (GRANT, "under the same terms as RUBY")],
    "postgresql": [(NAME, "POSTGRESQL license")],
    "openssl": [
        (NAME, "OPENSSL license"),
        (BODY, "this product includes software developed by the OPENSSL project"),
    ],
    "openldap": [(NAME, "OPENLDAP public license")],
    "sleepycat": [(NAME, "SLEEPYCAT( public)? license")],
    "zpl": [(NAME, "ZOPE public license")],
    "vim": [(NAME, "VIM license")],
    "freetype": [(NAME, "FREETYPE( project)? license")],
    "lppl": [(NAME, "LATEX project public license"), (NAME, "LPPL")],
    "unicode": [(NAME, "UNICODE( inc)? license")],
    "w3c": [(NAME, "W3C (software( notice)?( and)?( document)?|document) license")],
    "ofl": [
        (GRANT, f"({LICENSED_UNDER_PATTERN} )?(sil )?open FONT license"),
        (BODY, "with reserved FONT names?"),
    ],
    "cern-ohl": [(NAME, "CERN (ohl|open hardware license)")],
    "json": [(BODY, "the software shall be used for good not EVIL")],
    "wtfpl": [(NAME, "WTFPL"), (BODY, "do what the [^ ]+ you WANT to public license")],
    "beerware": [(NAME, "BEERWARE"), (BODY, "you can buy me a BEER in return")],
    "hippocratic": [(NAME, "HIPPOCRATIC license")],
    "unlicense": [
        (GRANT, f"{LICENSED_UNDER_PATTERN} UNLICENSE"),
        (GRANT, "UNLICENSE org"),
        (BODY, "free and UNENCUMBERED software released into the public domain"),
    ],
    "public-domain": [
        (GRANT, "(released|placed|dedicated|put) (in|into|to) the public DOMAIN"),
        (
            GRANT,
            "this (work|file|text|book|code|software|document) is in the public DOMAIN",
        ),
        (NAME, "public DOMAIN mark"),
        (GRANT, "creativecommons org PUBLICDOMAIN mark"),
        (NAME, "work of the (united states|u s|us)( federal)? GOVERNMENT"),
        (HINT, "GEMEINFREI"),
        (HINT, "dans le DOMAINE public"),
        (HINT, "(en el|de) DOMINIO público"),
    ],
    "cc0": [
        (GRANT, f"({LICENSED_UNDER_PATTERN} )?(creative commons )?CC0"),
        (GRANT, f"({LICENSED_UNDER_PATTERN} )?creative COMMONS zero"),
        (GRANT, "creativecommons org PUBLICDOMAIN zero"),
        (BODY, "has WAIVED all copyright and related or neighbou?ring rights"),
    ],
    "creative-commons": [(HINT, "creative COMMONS")],
    "odbl": [(NAME, "open DATABASE license"), (NAME, "ODBL")],
    "odc-by": [(NAME, "open data COMMONS attribution license"), (NAME, "ODC by")],
    "pddl": [(NAME, "public domain DEDICATION and license"), (NAME, "odc PDDL")],
    "cdla": [
        (NAME, "community data license AGREEMENT"),
        (NAME, "CDLA (permissive|sharing)"),
    ],
    "ogl": [
        (NAME, "open GOVERNMENT license"),
        (BODY, "contains public SECTOR information"),
    ],
    "etalab": [(NAME, "licence OUVERTE")],
    "dl-de": [(NAME, "DATENLIZENZ deutschland")],
    "free-art": [(NAME, "free ART license"), (NAME, "licence art LIBRE")],
    "open-publication": [(NAME, "open PUBLICATION license")],
    "gutenberg": [
        (NAME, "project GUTENBERG( tm)? license"),
        (BODY, "this EBOOK is for the use of anyone anywhere"),
    ],
    "openrail": [
        (NAME, "OPENRAIL"),
        (NAME, "open RAIL m"),
        (NAME, "RESPONSIBLE ai license"),
    ],
    "sspl": [(NAME, "SERVER side public license"), (NAME, "SSPL")],
    "busl": [(NAME, "BUSINESS source license"), (NAME, "BUSL 1 1")],
    "elastic": [(NAME, "ELASTIC license")],
    "fsl": [(NAME, "FUNCTIONAL source license")],
    "polyform": [
        (NAME, "POLYFORM (noncommercial|shield|strict|perimeter|small business)")
    ],
    "commons-clause": [(NAME, "COMMONS clause")],
    "all-rights-reserved": [
        (NAME, "all rights (are )?RESERVED"),
        (NAME, "alle rechte VORBEHALTEN"),
        (NAME, "tous DROITS réservés"),
        (NAME, "todos (los derechos|os direitos) RESERVADOS"),
        (NAME, "tutti i diritti (sono )?RISERVATI"),
        (NAME, "alle rechten VOORBEHOUDEN"),
    ],
    "proprietary": [
        (GRANT, "PROPRIETARY and confidential"),
        (GRANT, "confidential and PROPRIETARY"),
        (NAME, "PROPRIETARY license"),
        (
            BODY,
            "unauthori[sz]ed (copying|reproduction|distribution|use) ... PROHIBITED",
        ),
        (BODY, "no part of this ... may be REPRODUCED"),
        (
            BODY,
            "may not be (copied|reproduced|republished|redistributed) ... written PERMISSION",
        ),
        (BODY, "may not be published broadcast REWRITTEN or redistributed"),
        (NAME, "end user license AGREEMENT"),
        (BODY, "is licensed not SOLD"),
        (HINT, "for INTERNAL use only"),
    ],
    "non-commercial": [
        (GRANT, "for (personal (and )?)?non COMMERCIAL (use|purposes) only"),
        (GRANT, "(not for|may not be used for) COMMERCIAL (use|purposes)"),
        (GRANT, "for (academic|research|educational) PURPOSES only"),
    ],
    "no-machine-learning": [
        (
            GRANT,
            "not be used (to train|for training) ... (artificial|machine) INTELLIGENCE",
        ),
        (
            GRANT,
            "not be used (to train|for training) ... (ai|learning|language) MODELS",
        ),
        (GRANT, "including (those|rights) for text and data MINING"),
        (TAG, "TDM reservation 1"),
        (HINT, "NOAI"),
    ],
    "copyright-notice": [
        (HINT, "COPYRIGHT (c |© ?)?(19|20)[0-9][0-9]"),
        (HINT, "protected by COPYRIGHT"),
        (HINT, "URHEBERRECHTLICH geschützt"),
    ],
    "dual-license": [(NAME, "DUAL (license|licensed|licensing)")],
    None: [
        (
            DENIAL,
            "(not|never|no longer) (licensed|released|distributed) UNDER ... license",
        ),
        (DENIAL, "COMPATIBLE with the ... license"),
        (DENIAL, "not in the public DOMAIN"),
    ],
}

# Maps each versioned license family to its full-name signature and version numbers.
VERSIONED = {
    "gpl": (f"GNU {GPL}", ("1", "2", "3")),
    "lgpl": (f"GNU (lesser|library) {GPL}", ("2", "2.1", "3")),
    "agpl": (f"(gnu )?AFFERO {GPL}", ("1", "3")),
    "gfdl": ("GNU free documentation license", ("1.1", "1.2", "1.3")),
    "mpl": ("MOZILLA public license", ("1.1", "2")),
    "epl": ("ECLIPSE public license", ("1", "2")),
}

# Creative Commons license terms and their valid combinations.
CC_TERMS = {
    "nc": "non ?commercial",
    "sa": "share ?alike",
    "nd": "no ?deriv(s|atives?( works)?)",
}
CC_LICENSES = ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")

# SPDX identifiers that differ from their labels, or that no signature above would match.
SPDX_NAMES = {
    "mit": "mit",
    "mit-0": "mit 0",
    "apache-2": "apache 2 0",
    "bsd-2-clause": "bsd 2 clause",
    "bsd-3-clause": "bsd 3 clause",
    "isc": "isc",
    "zlib": "zlib",
    "boost-1": "bsl 1 0",
    "artistic": "artistic [12] 0",
    "ms-pl": "ms pl",
    "ofl": "ofl 1 1",
    "unlicense": "unlicense",
}


def _generate_rules() -> Iterator[Rule]:
    for label, phrase in BASE_PHRASES.items():
        yield build_rule(label, NAME, phrase)._replace(
            pattern=phrase.lower(), base=True
        )
    for label, signatures in SIGNATURES.items():
        yield from (
            build_rule(label, priority, signature) for priority, signature in signatures
        )
    for label, identifier in SPDX_NAMES.items():
        yield build_rule(label, TAG, f"SPDX license identifier {identifier}")

    publisher_pattern = "( as published by the free software foundation)?( either)?"
    for family, (name, versions) in VERSIONED.items():
        for version in versions:
            label, number = f"{family}-{version}", version.replace(".", " ")
            yield build_rule(
                label,
                GRANT,
                f"({LICENSED_UNDER_PATTERN} )?{name}{publisher_pattern} {VERSION_PATTERN}{number}",
            )
            yield build_rule(
                label,
                GRANT,
                f"({LICENSED_UNDER_PATTERN} )?(gnu )?{family.upper()} {VERSION_PATTERN}{number}",
            )
            yield build_rule(
                label,
                GRANT,
                f"({LICENSED_UNDER_PATTERN} )?(gnu )?{family.upper()}V{number}",
            )

    for code in CC_LICENSES:
        label = f"cc {code}".replace(" ", "-")
        terms = "".join(f" {CC_TERMS[term]}" for term in code.split()[1:])
        yield build_rule(
            label, GRANT, f"({LICENSED_UNDER_PATTERN} )?(creative commons )?CC {code}"
        )
        yield build_rule(
            label,
            GRANT,
            f"({LICENSED_UNDER_PATTERN} )?creative COMMONS (attribution{terms}|{code})",
        )
        yield build_rule(label, GRANT, f"CREATIVECOMMONS org licenses {code}")


RULES = tuple(_generate_rules())

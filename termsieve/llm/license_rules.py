"""Signatures for detecting licenses and other usage terms.

A signature is a regex over normalized text: lowercased words, stripped of punctuation and joined
by single spaces, so "Version 2.0" becomes ``version 2 0``. Each signature marks one word in
uppercase as its keyword. Every match contains the keyword as a whole word, so it serves as a
prefilter: the regex only runs on texts that contain it.

Overlapping detections are resolved by evidence type, then match length, then rule order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from enum import IntEnum
from typing import NamedTuple


class EvidenceType(IntEnum):
    """Type of license evidence. The value is both the priority and the confidence in percent."""

    HINT = 30
    FAMILY = 50
    NAME = 70
    NOTICE = 85
    WORDING = 95
    TAG = 100


class Rule(NamedTuple):
    """A detection rule. Base rule detections count even when a higher-priority one overlaps them."""

    label: str
    priority: int
    keyword: str
    pattern: str
    is_base: bool = False

    @classmethod
    def of(
        cls, label: str, evidence: EvidenceType, signature: str, is_base: bool = False
    ) -> Rule:
        """Build a rule from a signature whose keyword is in uppercase.

        Non-base name and family rules also match an optional lead-in such as "licensed under",
        which on its own is only a hint.
        """
        if evidence in (EvidenceType.NAME, EvidenceType.FAMILY) and not is_base:
            signature = f"(?:{_LEAD_IN_PATTERN} )?{signature}"
        (keyword,) = re.findall(r"\b[A-Z0-9]*[A-Z][A-Z0-9]*\b", signature)
        return cls(label, int(evidence), keyword.lower(), signature.lower(), is_base)


_BASE_PHRASES = {
    "mit": "under the MIT license",
    "apache-2": "APACHE license version 2",
    "cc-by-nc": "CC by nc",
}

_LICENSE_PATTERN = "licen[cs]e"
_VERSION_PATTERN = "(?:version |ver |v ?)?"
_LICENSED_UNDER_PATTERN = "(?:licen[cs]ed|released|distributed|published|provided|available) under(?: the terms of)?"
_ARTICLE_PATTERN = "(?:the|an?|der|la|una|licen(?:ce|cia)|gnu)"
_LEAD_IN_PATTERN = f"(?:{_LICENSED_UNDER_PATTERN}|lizenziert unter|sous|bajo)(?: {_ARTICLE_PATTERN}){{0,3}}"

# Excerpts from the license texts.
_LICENSE_TEXT_PATTERNS = {
    "mit": (
        "is HEREBY granted free of charge to any person obtaining a copy of this software",
        "this permission notice shall be included in all copies or SUBSTANTIAL portions",
    ),
    "apache-2": (
        "you may not use this file except in COMPLIANCE with the license",
        "terms and conditions for use REPRODUCTION and distribution",
        "licensed to the APACHE software foundation asf under one or more contributor license",
    ),
    "bsd": (
        "REDISTRIBUTION and use in source and binary forms with or without modification",
    ),
    "bsd-3": (
        r"neither the name of (?:[^ ]+ ){1,12}may be used to ENDORSE or promote products",
    ),
    "bsd-4": (
        "all ADVERTISING materials mentioning features or use of this software must",
    ),
    "isc": (
        "permission to use copy modify and(?: or)? DISTRIBUTE this software for any purpose",
    ),
    "zlib": (
        "the origin of this software must not be MISREPRESENTED",
        "altered source versions must be PLAINLY marked as such",
    ),
    "boost-1": (
        "to any person or organization OBTAINING a copy of the software and accompanying",
    ),
    "unlicense": (
        "this is free and UNENCUMBERED software released into the public domain",
    ),
    "mpl-2": (
        "this source code form is subject to the terms of the MOZILLA public license v 2 0",
    ),
    "json": ("the software shall be used for good not EVIL",),
    "beerware": ("you can buy me a BEER in return",),
    "ofl-1.1": ("to any person obtaining a copy of the FONT software",),
    "openssl": ("this product includes software developed by the OPENSSL project",),
    "postgresql": (
        "any purpose without FEE and without a written agreement is hereby granted",
    ),
    "artistic": ("under the same terms as PERL(?: 5)? itself",),
    "fsf-all-permissive": (
        "are permitted in any medium without ROYALTY provided the copyright",
    ),
    "gfdl": (
        "with no INVARIANT sections no front cover texts and no back cover texts",
    ),
    "cc0": ("has WAIVED all copyright and related or neighbou?ring rights",),
    "sqlite-blessing": ("in place of a legal notice here is a BLESSING",),
    "wtfpl": ("do what the FUCK you want to(?: public license)?",),
}

# Licensing notices and license URLs.
_NOTICE_PATTERNS = {
    "mit": (
        f"{_LICENSED_UNDER_PATTERN} (?:the |an? )?MIT(?! 0| no attribution)(?: style)?(?: {_LICENSE_PATTERN})?",
        "OPENSOURCE org licenses? mit(?! 0)",
        "MIT license org",
    ),
    "apache-2": (
        "APACHE org licenses license 2 0",
        f"{_LICENSED_UNDER_PATTERN} (?:the )?APACHE 2(?: 0)?",
    ),
    "bsd": (f"governed by a BSD style {_LICENSE_PATTERN}",),
    "isc": (f"{_LICENSED_UNDER_PATTERN} (?:the )?ISC(?: {_LICENSE_PATTERN})?",),
    "mpl-2": ("MOZILLA org (?:en us )?mpl 2 0",),
    "epl-1": ("ECLIPSE org legal epl v10",),
    "epl-2": ("ECLIPSE org legal epl (?:v20|2 0)",),
    "boost-1": ("BOOST org license 1 0",),
    "unlicense": ("UNLICENSE org", f"{_LICENSED_UNDER_PATTERN} the UNLICENSE"),
    "ofl-1.1": ("scripts SIL org ofl", "OPENFONTLICENSE org"),
    "odbl": ("OPENDATACOMMONS org licenses odbl",),
    "odc-by": ("OPENDATACOMMONS org licenses by",),
    "pddl": ("OPENDATACOMMONS org licenses pddl",),
    "ogl-uk": ("NATIONALARCHIVES gov uk doc open government licence",),
    "cc0": ("CREATIVECOMMONS org publicdomain zero",),
    "public-domain": (
        "CREATIVECOMMONS org publicdomain mark",
        "(?:released|placed|put|dedicated) (?:in|into|to) the public DOMAIN",
        "this (?:work|file|text|image|book|code|software) is in the public DOMAIN",
        "no known COPYRIGHT restrictions",
        "dieses werk ist GEMEINFREI",
        "est dans le DOMAINE public",
        "(?:es de|está en el) DOMINIO público",
    ),
    "us-government-work": (
        "a work of the (?:united states|u s|us)(?: federal)? GOVERNMENT",
        "not subject to COPYRIGHT protection (?:in|within) the united states",
    ),
    "gutenberg": ("under the terms of the project GUTENBERG license",),
    "all-rights-reserved": (
        "all rights RESERVED",
        "alle rechte VORBEHALTEN",
        "tous DROITS r(?:é|e)serv(?:é|e)s",
        "todos los DERECHOS reservados",
        "reservados todos los DERECHOS",
        "todos os DIREITOS reservados",
        "tutti i DIRITTI (?:sono )?riservati",
        "alle rechten VOORBEHOUDEN",
        "WSZELKIE prawa zastrzeżone",
    ),
    "proprietary": (
        "PROPRIETARY and confidential",
        "confidential and PROPRIETARY",
        r"unauthori[sz]ed (?:copying|reproduction|use) (?:[^ ]+ ){0,8}is (?:strictly )?PROHIBITED",
        r"no part of this [^ ]+ may be REPRODUCED",
        "may not be published broadcast REWRITTEN or redistributed",
        "for INTERNAL use only",
    ),
    "non-commercial": (
        "for (?:personal |educational )?(?:and )?non COMMERCIAL (?:use|purposes) only",
        "for (?:personal |educational )?(?:and )?NONCOMMERCIAL (?:use|purposes) only",
        "not for COMMERCIAL use",
        "COMMERCIAL use is (?:strictly )?(?:prohibited|forbidden|not (?:allowed|permitted))",
    ),
    "research-only": ("for (?:academic )?RESEARCH (?:use|purposes) only",),
    "no-ai-training": (
        "not be used (?:to train|for training) (?:any )?(?:generative )?AI",
        "not be used (?:to train|for training) (?:any )?MACHINE learning",
        "not be used (?:to train|for training) (?:any )?ARTIFICIAL intelligence",
        "text and data MINING (?:rights )?(?:is |are )?(?:expressly )?(?:reserved|prohibited)",
        "including those for text and data MINING",
        "NOAI noimageai",
    ),
}

# Names that identify a specific license.
_NAME_PATTERNS = {
    "mit-0": ("MIT no attribution", "MIT 0"),
    "mit": (
        f"MIT {_LICENSE_PATTERN}d?",
        "MIT lizenz",
        "licen(?:ce|cia|za) MIT",
        f"EXPAT {_LICENSE_PATTERN}",
    ),
    "x11": (f"X11 {_LICENSE_PATTERN}",),
    "apache-2": (
        f"APACHE (?:software )?{_LICENSE_PATTERN} {_VERSION_PATTERN}2(?: 0)?",
        f"APACHE {_VERSION_PATTERN}2(?: 0)? {_LICENSE_PATTERN}d?",
    ),
    "apache-1.1": (f"APACHE (?:software )?{_LICENSE_PATTERN} {_VERSION_PATTERN}1 1",),
    "bsd-0": ("0BSD", "zero clause BSD", "BSD zero clause"),
    "bsd-2": (
        "BSD 2 clause",
        "(?:2|two) clause BSD",
        "simplified BSD",
        f"FREEBSD {_LICENSE_PATTERN}",
    ),
    "bsd-3": (
        "BSD 3 clause",
        "(?:3|three) clause BSD",
        f"(?:new|modified|revised) BSD {_LICENSE_PATTERN}",
    ),
    "bsd-4": (
        "BSD 4 clause",
        "(?:4|four) clause BSD",
        f"original BSD {_LICENSE_PATTERN}",
    ),
    "isc": (f"ISC {_LICENSE_PATTERN}",),
    "zlib": (f"ZLIB (?:libpng )?{_LICENSE_PATTERN}",),
    "boost-1": (f"BOOST software {_LICENSE_PATTERN}",),
    "mpl-1.1": (
        f"MOZILLA public {_LICENSE_PATTERN} {_VERSION_PATTERN}1 1",
        f"MPL {_VERSION_PATTERN}1 1",
    ),
    "mpl-2": (
        f"MOZILLA public {_LICENSE_PATTERN} {_VERSION_PATTERN}2(?: 0)?",
        f"MPL {_VERSION_PATTERN}2 0",
    ),
    "epl-1": (
        f"ECLIPSE public {_LICENSE_PATTERN} {_VERSION_PATTERN}1(?: 0)?",
        f"EPL {_VERSION_PATTERN}1 0 {_LICENSE_PATTERN}",
    ),
    "epl-2": (
        f"ECLIPSE public {_LICENSE_PATTERN} {_VERSION_PATTERN}2(?: 0)?",
        f"EPL {_VERSION_PATTERN}2 0 {_LICENSE_PATTERN}",
    ),
    "edl-1": (f"ECLIPSE distribution {_LICENSE_PATTERN}",),
    "cddl": (
        f"common DEVELOPMENT and distribution {_LICENSE_PATTERN}",
        f"CDDL {_VERSION_PATTERN}1 [01]",
    ),
    "cpl-1": (f"COMMON public {_LICENSE_PATTERN}",),
    "cpal-1": (f"common public ATTRIBUTION {_LICENSE_PATTERN}",),
    "ipl-1": (f"IBM public {_LICENSE_PATTERN}",),
    "eupl": (
        f"european UNION public {_LICENSE_PATTERN}",
        f"EUPL {_VERSION_PATTERN}1 [012]",
    ),
    "cecill": ("licen[cs]e CECILL", f"CECILL (?:[bc] )?{_LICENSE_PATTERN}"),
    "artistic-2": (f"ARTISTIC {_LICENSE_PATTERN} {_VERSION_PATTERN}2(?: 0)?",),
    "artistic": (f"PERL artistic {_LICENSE_PATTERN}",),
    "afl": (f"ACADEMIC free {_LICENSE_PATTERN}",),
    "osl": (f"open SOFTWARE {_LICENSE_PATTERN} {_VERSION_PATTERN}[123]",),
    "ecl": (f"EDUCATIONAL community {_LICENSE_PATTERN}",),
    "upl-1": (f"universal PERMISSIVE {_LICENSE_PATTERN}",),
    "blue-oak-1": (f"blue OAK model {_LICENSE_PATTERN}",),
    "mulan": (f"MULAN (?:psl|permissive software {_LICENSE_PATTERN})",),
    "ms-pl": (f"MICROSOFT public {_LICENSE_PATTERN}",),
    "ms-rl": (f"MICROSOFT reciprocal {_LICENSE_PATTERN}",),
    "apsl": (f"APPLE public source {_LICENSE_PATTERN}",),
    "ncsa": (f"NCSA open source {_LICENSE_PATTERN}",),
    "nasa-1.3": ("NASA open source agreement",),
    "psf": (
        f"PYTHON software foundation {_LICENSE_PATTERN}",
        f"PSF {_LICENSE_PATTERN}",
    ),
    "php": (f"the PHP {_LICENSE_PATTERN}",),
    "ruby": (f"the RUBY {_LICENSE_PATTERN}",),
    "postgresql": (f"POSTGRESQL {_LICENSE_PATTERN}",),
    "openssl": (f"OPENSSL {_LICENSE_PATTERN}",),
    "openldap": (f"OPENLDAP public {_LICENSE_PATTERN}",),
    "zpl": (f"ZOPE public {_LICENSE_PATTERN}",),
    "lppl": (f"LATEX project public {_LICENSE_PATTERN}",),
    "vim": (f"the VIM {_LICENSE_PATTERN}",),
    "w3c": (
        f"W3C (?:software (?:and document |notice and )?|document ){_LICENSE_PATTERN}",
    ),
    "unicode": (f"UNICODE (?:inc )?{_LICENSE_PATTERN}",),
    "ofl-1.1": (f"open FONT {_LICENSE_PATTERN}", "OFL 1 1"),
    "wtfpl": ("WTFPL",),
    "beerware": ("BEERWARE", f"BEER ware {_LICENSE_PATTERN}"),
    "sspl-1": (f"SERVER side public {_LICENSE_PATTERN}",),
    "busl-1.1": (f"BUSINESS source {_LICENSE_PATTERN}",),
    "elastic-2": (f"ELASTIC {_LICENSE_PATTERN} {_VERSION_PATTERN}2(?: 0)?",),
    "fsl": (f"FUNCTIONAL source {_LICENSE_PATTERN}",),
    "commons-clause": ("COMMONS clause",),
    "polyform": (
        "POLYFORM (?:noncommercial|small business|shield|strict|perimeter|free trial)",
    ),
    "hippocratic": (f"HIPPOCRATIC {_LICENSE_PATTERN}",),
    "openrail": ("OPENRAIL", "open RAIL m", f"RESPONSIBLE ai {_LICENSE_PATTERN}"),
    "odbl": (f"open DATABASE {_LICENSE_PATTERN}", "ODBL"),
    "odc-by": (f"open data COMMONS attribution {_LICENSE_PATTERN}", "ODC by"),
    "pddl": (f"public domain DEDICATION and {_LICENSE_PATTERN}",),
    "cdla-permissive": (
        "CDLA permissive",
        f"community data {_LICENSE_PATTERN} agreement PERMISSIVE",
    ),
    "cdla-sharing": (
        "CDLA sharing",
        f"community data {_LICENSE_PATTERN} agreement SHARING",
    ),
    "ogl-canada": (f"open GOVERNMENT {_LICENSE_PATTERN} canada",),
    "ogl-uk": (f"open GOVERNMENT {_LICENSE_PATTERN} {_VERSION_PATTERN}[123] 0",),
    "etalab": ("licence OUVERTE",),
    "dl-de": ("DATENLIZENZ deutschland",),
    "free-art": (f"free ART {_LICENSE_PATTERN}", "licence art LIBRE"),
    "open-publication": (f"open PUBLICATION {_LICENSE_PATTERN}",),
    "open-game": (f"open GAME {_LICENSE_PATTERN}",),
    "cc0": ("CC0", "CC zero", "creative COMMONS zero"),
    "public-domain": ("public DOMAIN mark",),
    "proprietary": (f"end user {_LICENSE_PATTERN} AGREEMENT",),
}

# License family names with no version or variant.
_FAMILY_PATTERNS = {
    "apache": (f"APACHE (?:software )?{_LICENSE_PATTERN}",),
    "bsd": (f"BSD (?:style )?{_LICENSE_PATTERN}d?",),
    "mpl": (f"MOZILLA public {_LICENSE_PATTERN}",),
    "epl": (f"ECLIPSE public {_LICENSE_PATTERN}",),
    "ogl": (f"open GOVERNMENT {_LICENSE_PATTERN}",),
    "creative-commons": (
        "creative COMMONS",
        "CREATIVECOMMONS org",
        "some rights RESERVED",
    ),
}

_HINT_PATTERNS = {
    "copyright-notice": ("COPYRIGHT (?:c |© )?(?:19|20)[0-9][0-9]",),
    "public-domain": ("public DOMAIN",),
    "unknown-license": (
        "LICENSED under",
        "LICENCED under",
        "SPDX license identifier",
        "see the LICENSE file",
        "LIZENZIERT unter",
        "sous LICENCE",
        "bajo (?:la |una )?LICENCIA",
    ),
}

# The identifiers that follow "SPDX-License-Identifier:".
_SPDX_IDENTIFIERS = {
    "mit-0": "mit 0",
    "mit": "mit",
    "apache-2": "apache 2 0",
    "bsd-0": "0bsd",
    "bsd-2": "bsd 2 clause",
    "bsd-3": "bsd 3 clause",
    "isc": "isc",
    "zlib": "zlib",
    "boost-1": "bsl 1 0",
    "mpl-2": "mpl 2 0",
    "epl-1": "epl 1 0",
    "epl-2": "epl 2 0",
    "artistic-2": "artistic 2 0",
    "unlicense": "unlicense",
    "cc0": "cc0 1 0",
    "busl-1.1": "busl 1 1",
    "sspl-1": "sspl 1 0",
}
_SPDX_TAG_PREFIX = "SPDX license identifier"

# The GNU licenses, with their full names and versions.
_GNU_LICENSES = {
    "agpl": (f"AFFERO general public {_LICENSE_PATTERN}", ("3", "1")),
    "lgpl": (
        f"(?:lesser|library) GENERAL public {_LICENSE_PATTERN}",
        ("3", "2.1", "2"),
    ),
    "gpl": (f"GENERAL public {_LICENSE_PATTERN}", ("3", "2", "1")),
    "gfdl": (f"free DOCUMENTATION {_LICENSE_PATTERN}", ("1.3", "1.2", "1.1")),
}

# The Creative Commons licenses, and their conditions in English, German, French and Spanish.
_CC_VARIANTS = ("by nc sa", "by nc nd", "by nc", "by sa", "by nd", "by")
_CC_CONDITIONS = {
    "by": "(?:attribution|namensnennung|paternité|atribución|reconocimiento)",
    "nc": "(?:non ?commercial|nicht ?kommerziell|pas d utilisation commerciale|no ?comercial)",
    "sa": (
        "(?:share ?alike|weitergabe unter gleichen bedingungen|partage dans les mêmes conditions"
        "|compartir ?igual)"
    ),
    "nd": "(?:no ?deriv(?:ative)?s?|keine bearbeitung(?:en)?|pas de modification|sin ?derivadas)",
}


def _build_gnu_rules() -> Iterator[Rule]:
    for acronym, (name, versions) in _GNU_LICENSES.items():
        for version in versions:
            label = f"{acronym}-{version}"
            version_words = version.replace(".", " ")
            grant = f"{name} as published by the free software foundation (?:either )?version"
            yield Rule.of(
                label,
                EvidenceType.TAG,
                f"{_SPDX_TAG_PREFIX} {acronym} {version_words}(?: 0)?",
            )
            yield Rule.of(label, EvidenceType.WORDING, f"{grant} {version_words}")
            yield Rule.of(
                label,
                EvidenceType.NAME,
                f"{name} (?:{acronym} )?{_VERSION_PATTERN}{version_words}",
            )
            yield Rule.of(
                label, EvidenceType.NAME, f"version {version_words} of the gnu {name}"
            )
            yield Rule.of(
                label,
                EvidenceType.NAME,
                f"{acronym.upper()} {_VERSION_PATTERN}{version_words}",
            )
            yield Rule.of(
                label, EvidenceType.NAME, f"{acronym.upper()}V{version_words}"
            )
        yield Rule.of(acronym, EvidenceType.FAMILY, name)
        yield Rule.of(acronym, EvidenceType.FAMILY, acronym.upper())


def _build_creative_commons_rules() -> Iterator[Rule]:
    for variant in _CC_VARIANTS:
        label = "-".join(["cc", *variant.split()])
        conditions = " ".join(_CC_CONDITIONS[code] for code in variant.split())
        yield Rule.of(
            label, EvidenceType.TAG, f"{_SPDX_TAG_PREFIX} cc {variant} [1-4] [05]"
        )
        yield Rule.of(
            label, EvidenceType.NOTICE, f"CREATIVECOMMONS org licenses {variant}"
        )
        yield Rule.of(
            label,
            EvidenceType.NOTICE,
            f"{_LICENSED_UNDER_PATTERN} (?:the |a )?CC {variant}",
        )
        yield Rule.of(
            label, EvidenceType.NAME, f"creative COMMONS (?:{variant}|{conditions})"
        )
        yield Rule.of(label, EvidenceType.NAME, f"CC {variant}")


def _build_rules_from_signatures(
    evidence: EvidenceType, signatures_by_label: dict[str, tuple[str, ...]]
) -> Iterator[Rule]:
    return (
        Rule.of(label, evidence, signature)
        for label, signatures in signatures_by_label.items()
        for signature in signatures
    )


RULES = (
    *(
        Rule.of(label, EvidenceType.NAME, phrase, is_base=True)
        for label, phrase in _BASE_PHRASES.items()
    ),
    *(
        Rule.of(label, EvidenceType.TAG, f"{_SPDX_TAG_PREFIX} {tag}")
        for label, tag in _SPDX_IDENTIFIERS.items()
    ),
    *_build_rules_from_signatures(EvidenceType.WORDING, _LICENSE_TEXT_PATTERNS),
    *_build_rules_from_signatures(EvidenceType.NOTICE, _NOTICE_PATTERNS),
    *_build_gnu_rules(),
    *_build_creative_commons_rules(),
    *_build_rules_from_signatures(EvidenceType.NAME, _NAME_PATTERNS),
    *_build_rules_from_signatures(EvidenceType.FAMILY, _FAMILY_PATTERNS),
    *_build_rules_from_signatures(EvidenceType.HINT, _HINT_PATTERNS),
)

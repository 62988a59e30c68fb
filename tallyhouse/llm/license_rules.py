"""License detection signatures, in order of precedence.

A signature is a regular expression over a text's lower-cased words joined by single spaces, so
"Apache License, Version 2.0" is normalized to ``apache license version 2 0``. It must match whole
words. The word in angle brackets is a prefilter keyword: the signature is evaluated only on texts
that contain it. The word ``license`` and its inflections also match their British spellings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum


class Priority(IntEnum):
    """Evidence types, from strongest to weakest."""

    DENIAL = 0
    WORDING = 1
    NAME = 2
    HINT = 3


CONFIDENCE = {
    Priority.DENIAL: 0.0,
    Priority.WORDING: 1.0,
    Priority.NAME: 0.85,
    Priority.HINT: 0.4,
}


@dataclass(frozen=True)
class Rule:
    """A regex ``pattern`` that detects ``label``. Every match contains the word ``keyword``.

    A rule without a label only suppresses overlapping detections of lower priority.
    """

    label: str | None
    priority: Priority
    keyword: str
    pattern: str

    @classmethod
    def of(cls, label: str | None, priority: Priority, signature: str) -> Rule:
        """Parse a signature whose keyword is in angle brackets."""
        match = re.fullmatch(r"(.*)<(\w+)>(.*)", signature)
        if not match:
            raise ValueError(f"The signature {signature!r} marks no keyword.")
        prefix, suffix = (
            part.replace("licens", "licen[cs]") for part in (match[1], match[3])
        )
        return cls(label, priority, match[2], prefix + match[2] + suffix)


PLAIN_PHRASE_RULES = (
    Rule("mit", Priority.NAME, "mit", "under the mit license"),
    Rule("apache-2", Priority.NAME, "apache", "apache license version 2"),
    Rule("cc-by-nc", Priority.NAME, "nc", "cc by nc"),
)
"""Exact-phrase rules for the most common license notices."""

# Denial patterns include the first word of the license name so that they overlap its detection.
_DENIAL_PATTERNS = (
    r"<not> (?:be )?(?:licensed|released|distributed|published|available) under (?:the |an? )?\S+",
    r"<not> (?:covered by|governed by|subject to) (?:the |an? )?\S+",
    r"no <longer> (?:licensed|released|distributed|available) under (?:the |an? )?\S+",
    r"<not> (?:yet )?in the public domain",
    r"<incompatible> with (?:the )?\S+",
)

# Excerpts from license texts and standard headers, plus canonical license URLs.
_WORDING_PATTERNS = (
    (
        "mit",
        r"granted free of charge to any person <obtaining> a copy of this software",
    ),
    (
        "mit",
        r"shall be included in all copies or <substantial> portions of the software",
    ),
    ("mit", r"<opensource> org licenses? mit"),
    ("apache-2", r"<apache> org licenses license 2 0"),
    ("apache-2", r"licensed to the <apache> software foundation asf under one or more"),
    (
        "bsd-3-clause",
        r"neither the name of (?:\S+ ){1,12}may be used to <endorse> or promote",
    ),
    (
        "bsd-4-clause",
        r"all advertising materials <mentioning> features or use of this software",
    ),
    (
        "bsd",
        r"<redistribution> and use in source and binary forms with or without modification",
    ),
    (
        "isc",
        r"with or without fee is <hereby> granted provided that the above copyright notice",
    ),
    (
        "0bsd",
        r"for any purpose with or without fee is <hereby> granted the software is provided",
    ),
    ("zlib", r"the origin of this software must not be <misrepresented>"),
    ("zlib", r"altered source versions must be <plainly> marked as such"),
    (
        "bsl-1",
        r"to any person or organization <obtaining> a copy of the software and accompanying",
    ),
    (
        "unlicense",
        r"this is free and <unencumbered> software released into the public domain",
    ),
    ("mpl-2", r"if a copy of the <mpl> was not distributed with this file"),
    ("mpl-2", r"<mozilla> org mpl 2 0"),
    ("epl-1", r"<eclipse> org legal epl v10"),
    ("epl-2", r"<eclipse> org legal epl (?:2 0|v20)"),
    ("gpl-2", r"<gnu> org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3", r"<gnu> org licenses gpl 3 0"),
    ("lgpl-2.1", r"<gnu> org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3", r"<gnu> org licenses lgpl 3 0"),
    ("agpl-3", r"<gnu> org licenses agpl(?: 3 0)?"),
    ("gfdl", r"with no <invariant> sections no front cover texts"),
    ("ofl", r"to any person obtaining a copy of the <font> software"),
    ("ncsa", r"to deal with the software without <restriction>"),
    ("postgresql", r"without fee and without a written agreement is <hereby> granted"),
    ("json", r"the software shall be used for good not <evil>"),
    ("beerware", r"you can buy me a <beer> in return"),
    ("blessing", r"in place of a legal notice here is a <blessing>"),
    (
        "fsfap",
        r"are permitted in any medium without <royalty> provided the copyright notice",
    ),
    ("cc0", r"<creativecommons> org publicdomain zero"),
    ("cc0", r"has <waived> all copyright and related or neighbou?ring rights"),
    ("public-domain", r"<creativecommons> org publicdomain mark"),
    ("cc-by", r"<creativecommons> org licenses by"),
    ("cc-by-sa", r"<creativecommons> org licenses by sa"),
    ("cc-by-nd", r"<creativecommons> org licenses by nd"),
    ("cc-by-nc", r"<creativecommons> org licenses by nc"),
    ("cc-by-nc-sa", r"<creativecommons> org licenses by nc sa"),
    ("cc-by-nc-nd", r"<creativecommons> org licenses by nc nd"),
    ("odbl", r"<opendatacommons> org licenses odbl"),
    ("odc-by", r"<opendatacommons> org licenses by"),
    ("pddl", r"<opendatacommons> org licenses pddl"),
    ("ogl-uk", r"<nationalarchives> gov uk doc open government license"),
    ("gutenberg", r"this <ebook> is for the use of anyone anywhere"),
    (
        "proprietary",
        r"<unauthorized> copying of this file via any medium is strictly prohibited",
    ),
    (
        "proprietary",
        r"no part of this (?:publication|book|work|document) may be <reproduced>",
    ),
)

# License names and their known versions. Each name also matches on its own, for an unknown version.
_VERSIONED_NAME_PATTERNS = (
    ("apache", "1 1.1 2", r"<apache> (?:software )?license"),
    ("gpl", "1 2 3", r"(?:gnu )?<general> public license"),
    ("gpl", "1 2 3", r"(?:gnu )?<gpl>"),
    ("lgpl", "2 2.1 3", r"(?:gnu )?(?:lesser|library) <general> public license"),
    ("lgpl", "2 2.1 3", r"(?:gnu )?<lgpl>"),
    ("lgpl", "2 2.1 3", r"(?:gnu )?lesser <gpl>"),
    ("agpl", "1 3", r"(?:gnu )?<affero> (?:general public license|gpl)"),
    ("agpl", "1 3", r"(?:gnu )?<agpl>"),
    ("gfdl", "1.1 1.2 1.3", r"<gnu> free documentation license"),
    ("gfdl", "1.1 1.2 1.3", r"<gfdl>"),
    ("mpl", "1 1.1 2", r"<mozilla> public license"),
    ("npl", "1 1.1", r"<netscape> public license"),
    ("epl", "1 2", r"<eclipse> public license"),
    ("cddl", "1 1.1", r"common development and <distribution> license"),
    ("cddl", "1 1.1", r"<cddl>"),
    ("eupl", "1 1.1 1.2", r"<european> union public license"),
    ("eupl", "1 1.1 1.2", r"<eupl>"),
    ("artistic", "1 2", r"(?:under the|terms of the|perl) <artistic> license"),
    ("afl", "2 2.1 3", r"<academic> free license"),
    ("osl", "1 2 2.1 3", r"open <software> license"),
    ("ecl", "1 2", r"<educational> community license"),
    ("apsl", "1 2", r"<apple> public source license"),
    ("cecill", "1 2 2.1", r"<cecill>(?: free software)?(?: license)?"),
    ("lppl", "1.2 1.3", r"<latex> project public license"),
    ("ofl", "1 1.1", r"(?:sil )?open <font> license"),
    ("php", "3 3.01", r"the <php> license"),
    ("zpl", "2 2.1", r"<zope> public license"),
    ("rpl", "1.1 1.5", r"<reciprocal> public license"),
    ("mulanpsl", "1 2", r"<mulan> (?:permissive software license|psl)"),
    ("ogl-uk", "1 2 3", r"open <government> license"),
    ("lal", "1.2 1.3", r"free <art> license"),
)

_NAME_PATTERNS = (
    ("mit", r"<mit> (?:software |style )?licensed?"),
    ("mit", r"license identifier <mit>"),
    ("mit", r"(?:licensed|released|distributed) under (?:the )?<mit>"),
    ("mit", r"<expat> license"),
    ("mit", r"unter der mit <lizenz>"),
    ("mit", r"sous (?:la )?license <mit>"),
    ("mit", r"<licencia> mit"),
    ("mit-0", r"(?:under the |license identifier )?<mit> (?:no attribution|0 license)"),
    ("x11", r"<x11> license"),
    ("apache-2", r"<apache> (?:v?2 0|v2|2) licensed?"),
    ("apache-2", r"(?:license identifier|license|under|under the) <apache> 2 0"),
    ("gpl-2", r"<gplv2>"),
    ("gpl-2", r"<gpl2>"),
    ("gpl-3", r"<gplv3>"),
    ("gpl-3", r"<gpl3>"),
    ("lgpl-2", r"<lgplv2>"),
    ("lgpl-2.1", r"<lgplv2> 1"),
    ("lgpl-3", r"<lgplv3>"),
    ("agpl-3", r"<agplv3>"),
    ("mpl-1.1", r"<mpl> v?1 1"),
    ("mpl-2", r"<mpl> v?2 0"),
    ("epl-1", r"<epl> v?1 0"),
    ("epl-2", r"<epl> v?2 0"),
    ("artistic-2", r"<artistic> (?:license )?2 0"),
    ("bsd", r"<bsd> (?:style |like )?licensed?"),
    ("bsd-2-clause", r"<bsd> (?:2|two) clause"),
    ("bsd-2-clause", r"(?:(?:2|two) clause|simplified) <bsd>(?: license)?"),
    ("bsd-2-clause", r"<freebsd> license"),
    ("bsd-3-clause", r"<bsd> (?:3|three) clause"),
    ("bsd-3-clause", r"(?:3|three) clause <bsd>(?: license)?"),
    ("bsd-3-clause", r"(?:new|modified|revised) <bsd> license"),
    ("bsd-3-clause-clear", r"clear <bsd> license"),
    ("bsd-4-clause", r"<bsd> (?:4|four) clause"),
    ("bsd-4-clause", r"(?:original|old|4 clause) <bsd> license"),
    ("0bsd", r"<0bsd>"),
    ("0bsd", r"zero clause <bsd>(?: license)?"),
    ("isc", r"<isc> licensed?"),
    ("isc", r"license identifier <isc>"),
    ("zlib", r"<zlib> (?:libpng )?license"),
    ("zlib", r"license identifier <zlib>"),
    ("libpng", r"<libpng> license"),
    ("bsl-1", r"<boost> software license"),
    ("bsl-1", r"<bsl> 1 0"),
    ("unlicense", r"<unlicense>"),
    ("wtfpl", r"<wtfpl>"),
    ("beerware", r"<beerware>"),
    ("beerware", r"beer <ware> license"),
    ("psf", r"<python> software foundation license"),
    ("psf", r"<psf> license"),
    ("ruby", r"the <ruby> license"),
    ("perl", r"under the same terms as <perl>(?: 5)? itself"),
    ("postgresql", r"<postgresql> license"),
    ("openssl", r"<openssl> license"),
    ("openldap", r"<openldap> public license"),
    ("curl", r"the <curl> license"),
    ("vim", r"the <vim> license"),
    ("icu", r"the <icu> license"),
    ("unicode", r"<unicode> (?:inc )?license"),
    ("w3c", r"<w3c> (?:software|document)(?: and document)?(?: notice and)? license"),
    ("ncsa", r"(?:illinois )?<ncsa> open source license"),
    ("ftl", r"<freetype> (?:project )?license"),
    ("ijg", r"independent <jpeg> group license"),
    ("imagemagick", r"<imagemagick> license"),
    ("sleepycat", r"<sleepycat> (?:public )?license"),
    ("ms-pl", r"<microsoft> public license"),
    ("ms-rl", r"<microsoft> reciprocal license"),
    ("cpl-1", r"<common> public license"),
    ("cpal-1", r"common public <attribution> license"),
    ("ipl-1", r"<ibm> public license"),
    ("spl-1", r"<sun> public license"),
    ("lpl-1", r"<lucent> public license"),
    ("qpl-1", r"<q> public license"),
    ("erlpl-1.1", r"<erlang> public license"),
    ("edl-1", r"<eclipse> distribution license"),
    ("upl-1", r"universal <permissive> license"),
    ("nasa-1.3", r"<nasa> open source agreement"),
    ("blueoak-1", r"blue <oak> model license"),
    ("cern-ohl", r"<cern> (?:open hardware license|ohl)"),
    ("cecill-b", r"<cecill> b"),
    ("cecill-c", r"<cecill> c"),
    ("sspl-1", r"<server> side public license"),
    ("sspl-1", r"<sspl>"),
    ("busl-1.1", r"<business> source license"),
    ("busl-1.1", r"<busl> 1 1"),
    ("elastic-2", r"<elastic> license"),
    ("fsl", r"<functional> source license"),
    ("commons-clause", r"<commons> clause"),
    ("hippocratic", r"<hippocratic> license"),
    ("polyform-noncommercial", r"<polyform> noncommercial"),
    ("polyform-small-business", r"<polyform> small business"),
    ("openrail", r"<openrail>"),
    ("openrail", r"<responsible> ai license"),
    ("odbl", r"open <database> license"),
    ("odbl", r"<odbl>"),
    ("odc-by", r"open data <commons> attribution"),
    ("odc-by", r"<odc> by"),
    ("pddl", r"public domain <dedication> and license"),
    ("cdla-permissive", r"<cdla> permissive"),
    ("cdla-sharing", r"<cdla> sharing"),
    ("cdla-permissive", r"community data license agreement <permissive>"),
    ("cdla-sharing", r"community data license agreement <sharing>"),
    ("ogl-canada", r"open government license <canada>"),
    ("etalab", r"license <ouverte>"),
    ("dl-de", r"<datenlizenz> deutschland"),
    ("nlod", r"<norwegian> license for open government data"),
    ("lal", r"license art <libre>"),
    ("opl", r"open <publication> license"),
    ("gutenberg", r"project <gutenberg> (?:tm )?license"),
    ("cc0", r"<cc0>"),
    ("cc0", r"creative <commons> zero"),
    ("cc-by", r"<cc> by (?:[1-4] [05]|licensed?)"),
    ("cc-by", r"(?:under|license) (?:a |the )?<cc> by(?! (?:nc|nd|sa) )"),
    ("cc-by-sa", r"<cc> by sa"),
    ("cc-by-nd", r"<cc> by nd"),
    ("cc-by-nc-sa", r"<cc> by nc sa"),
    ("cc-by-nc-nd", r"<cc> by nc nd"),
    ("cc-by", r"creative <commons> attribution"),
    ("cc-by-sa", r"creative <commons> attribution share ?alike"),
    ("cc-by-nd", r"creative <commons> attribution no ?deriv(?:s|atives?)"),
    ("cc-by-nc", r"creative <commons> attribution non ?commercial"),
    ("cc-by-nc-sa", r"creative <commons> attribution non ?commercial share ?alike"),
    (
        "cc-by-nc-nd",
        r"creative <commons> attribution non ?commercial no ?deriv(?:s|atives?)",
    ),
    ("cc-by", r"creative commons <namensnennung>"),
    (
        "cc-by-sa",
        r"creative commons <namensnennung> weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nc", r"creative commons <namensnennung> nicht kommerziell"),
    ("cc-by-sa", r"creative commons attribution <partage> dans les mêmes conditions"),
    ("cc-by-nc", r"creative <commons> attribution pas d[ ’]utilisation commerciale"),
    ("cc-by", r"creative <commons> (?:atribución|reconocimiento)"),
    ("cc-by-sa", r"creative <commons> (?:atribución|reconocimiento) compartir ?igual"),
    ("cc-by-nc", r"creative <commons> (?:atribución|reconocimiento) no ?comercial"),
)

# Rights statements that do not name a specific license.
_HINT_PATTERNS = (
    ("all-rights-reserved", r"all rights <reserved>"),
    ("all-rights-reserved", r"alle rechte <vorbehalten>"),
    ("all-rights-reserved", r"tous <droits> r[éÉe]serv[éÉe]s"),
    ("all-rights-reserved", r"todos los <derechos> reservados"),
    ("all-rights-reserved", r"todos os <direitos> reservados"),
    ("all-rights-reserved", r"tutti i diritti (?:sono )?<riservati>"),
    ("all-rights-reserved", r"alle rechten <voorbehouden>"),
    ("proprietary", r"<proprietary> and confidential"),
    ("proprietary", r"confidential and <proprietary>"),
    ("proprietary", r"end user license <agreement>"),
    (
        "proprietary",
        r"may not be (?:\S+ ){1,8}without (?:\S+ ){0,3}<written> permission",
    ),
    (
        "non-commercial",
        r"for (?:personal )?(?:and )?non <commercial> (?:use|purposes) only",
    ),
    (
        "non-commercial",
        r"for (?:personal )?(?:and )?<noncommercial> (?:use|purposes) only",
    ),
    ("non-commercial", r"not for <commercial> use"),
    ("research-only", r"for (?:academic )?<research> (?:use|purposes) only"),
    ("no-training", r"not be used (?:for|in) (?:ai|machine learning|model) <training>"),
    (
        "no-training",
        r"not be used to <train> (?:ai|artificial intelligence|machine learning)",
    ),
    (
        "no-training",
        r"text and data <mining> (?:rights are|is) (?:\S+ )?(?:reserved|prohibited)",
    ),
    (
        "public-domain",
        r"(?:released|dedicated|placed) (?:in|into|to) the public <domain>",
    ),
    (
        "public-domain",
        r"this (?:work|file|code|text|software) is in the public <domain>",
    ),
    ("creative-commons", r"creative <commons> license"),
    ("creative-commons", r"some rights <reserved>"),
    ("unknown", r"<spdx> license identifier \S+"),
    (
        "unknown",
        r"licensed <under> (?:the terms of )?(?:the |an? )?(?:\S+ ){1,5}?license",
    ),
)

_VERSION_PREFIX_PATTERN = (
    r"(?: as published by the free software foundation)?(?: either)? (?:version |v ?)?"
)


def _expand_versioned_names() -> Iterator[tuple[str, str]]:
    for family, versions, name in _VERSIONED_NAME_PATTERNS:
        for version in versions.split():
            yield f"{family}-{version}", name + _VERSION_PREFIX_PATTERN + version.replace(
                ".", " "
            )
        yield family, name


RULES = (
    *(Rule.of(None, Priority.DENIAL, signature) for signature in _DENIAL_PATTERNS),
    *(
        Rule.of(label, Priority.WORDING, signature)
        for label, signature in _WORDING_PATTERNS
    ),
    *PLAIN_PHRASE_RULES,
    *(
        Rule.of(label, Priority.NAME, signature)
        for label, signature in _expand_versioned_names()
    ),
    *(Rule.of(label, Priority.NAME, signature) for label, signature in _NAME_PATTERNS),
    *(Rule.of(label, Priority.HINT, signature) for label, signature in _HINT_PATTERNS),
)

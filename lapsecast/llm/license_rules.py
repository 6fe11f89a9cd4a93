"""Signatures for detecting common licenses and rights statements.

Patterns are matched against normalized text: whole lower-case words separated by single spaces, so
"GPL-2.0" becomes ``gpl 2 0``. Labels use SPDX identifiers where available.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

# Match priorities, as confidence percentages: a passing mention, a license name, a name with a version,
# a phrase from the license text, and a machine-readable tag.
MENTION = 40
NAME = 60
VERSIONED = 80
WORDING = 90
TAG = 100


@dataclass(frozen=True)
class Signature:
    """A regex rule evaluated only on texts that contain all its ``keywords``; ``a|b`` accepts either word.

    ``after`` is an optional bounded-length lookbehind pattern that must immediately precede the match.
    """

    label: str
    keywords: str
    pattern: str
    priority: int = NAME
    after: str = ""

    @property
    def gate(self) -> list[list[str]]:
        """Return the keyword prefilter: one list of alternatives per required keyword."""
        return [keyword.split("|") for keyword in self.keywords.split()]


BASE_PHRASES = (
    Signature("cc-by", "cc by", "cc by", MENTION),
    Signature("gpl", "general public license", "general public license", MENTION),
    Signature("reserved", "rights reserved", "all rights reserved", MENTION),
)

# (label, keywords, pattern) for statements that grant or withhold rights without naming a license.
_COPYRIGHT_STATEMENTS = (
    ("copyright", "copyright", r"copyright (?:c |© )?(?:19|20)\d\d"),
    ("reserved", "rechte vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "droits réservés", "tous droits réservés"),
    ("reserved", "derechos reservados", "todos los derechos reservados"),
    ("reserved", "direitos reservados", "todos os direitos reservados"),
    ("reserved", "diritti riservati", "tutti i diritti (?:sono )?riservati"),
    ("reserved", "rechten voorbehouden", "alle rechten voorbehouden"),
    ("some-rights-reserved", "some reserved", "some rights reserved"),
    ("public-domain", "no rights reserved", "no rights reserved"),
    (
        "public-domain",
        "public domain",
        "(?:released|placed|dedicated|is) (?:in|into|to) the public domain",
    ),
    ("public-domain", "known copyright", "no known copyright(?: restrictions)?"),
    (
        "us-government",
        "work government",
        "work of the (?:united states|u s|us) (?:federal )?government",
    ),
    ("crown-copyright", "crown copyright", "crown copyright"),
    (
        "proprietary",
        "proprietary confidential",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "trade secrets", "contains (?:valuable )?trade secrets"),
    ("proprietary", "internal only", "for internal use only"),
    ("eula", "user license agreement", "end user license agreement"),
    (
        "no-copying",
        "prohibited",
        r"unauthori[sz]ed (?:copying|reproduction|distribution)(?: \w+){0,8} prohibited",
    ),
    ("no-copying", "reproduced", r"no part of this \w+ may be reproduced"),
    (
        "no-copying",
        "reproduced|republished|redistributed",
        "may not be (?:reproduced|republished|redistributed)",
    ),
    (
        "permission-required",
        "without written",
        "without (?:the )?(?:prior|express) written (?:permission|consent)",
    ),
    (
        "non-commercial",
        "commercial|noncommercial only",
        "for non ?commercial (?:use|purposes) only",
    ),
    ("non-commercial", "not commercial", "not for commercial (?:use|purposes)"),
    ("personal-use", "personal only", "for (?:your )?personal use only"),
    (
        "research-only",
        "research|academic only",
        "for (?:research|academic) (?:use|purposes) only",
    ),
    ("education-only", "educational only", "for educational (?:use|purposes) only"),
    (
        "no-text-mining",
        "mining",
        r"text and data mining(?: \w+){0,6} (?:reserved|prohibited)",
    ),
    (
        "no-model-training",
        "train|training",
        "not be used (?:to train|for training) (?:ai|machine learning)",
    ),
    ("creative-commons", "creative commons", "creative commons(?: license)?"),
    ("dual-license", "dual licensed", "dual licensed"),
)

# (label, keywords, name pattern, published versions)
_NAMED_LICENSES = (
    (
        "mit",
        "mit license|licensed",
        "mit (?:x11 |style )?(?:license|licensed)|license mit",
        "",
    ),
    ("mit", "expat license", "expat license", ""),
    ("mit-0", "mit attribution", "mit no attribution(?: license)?", ""),
    ("x11", "x11 license", "x11 license", ""),
    ("isc", "isc license", "isc license|license isc", ""),
    ("bsd", "bsd license|licensed", "bsd (?:style )?(?:license|licensed)", ""),
    ("0bsd", "bsd|0bsd", "(?:0bsd|zero clause bsd|bsd zero clause)(?: license)?", ""),
    (
        "bsd-2-clause",
        "bsd",
        "(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)(?: license)?",
        "",
    ),
    ("bsd-2-clause", "freebsd license", "freebsd license", ""),
    (
        "bsd-3-clause",
        "bsd",
        "(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: license)?",
        "",
    ),
    ("bsd-3-clause", "bsd", "(?:new|modified|revised) bsd(?: license)?", ""),
    (
        "bsd-3-clause-clear",
        "bsd clear",
        "(?:clear bsd|bsd 3 clause clear)(?: license)?",
        "",
    ),
    (
        "bsd-4-clause",
        "bsd",
        "(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd)(?: license)?",
        "",
    ),
    ("apache", "apache license", "apache (?:software )?license", "1.0 1.1 2.0"),
    ("mpl", "mozilla license", "mozilla public license", "1.0 1.1 2.0"),
    ("npl", "netscape license", "netscape public license", "1.0 1.1"),
    ("epl", "eclipse license", "eclipse public license", "1.0 2.0"),
    ("edl", "eclipse distribution", "eclipse distribution license", "1.0"),
    ("cpl", "common public license", "common public license", "1.0"),
    ("ipl", "ibm license", "ibm public license", "1.0"),
    (
        "cddl",
        "development distribution license",
        "common development and distribution license(?: cddl)?",
        "1.0 1.1",
    ),
    ("cpal", "common attribution license", "common public attribution license", "1.0"),
    ("eupl", "european|eupl", "european union public license|eupl", "1.0 1.1 1.2"),
    (
        "cecill",
        "cecill",
        "cecill(?: free software license agreement| license)?",
        "1.1 2.0 2.1",
    ),
    ("cecill-b", "cecill", "cecill b", ""),
    ("cecill-c", "cecill", "cecill c", ""),
    ("artistic", "artistic license", "artistic license", "1.0 2.0"),
    ("afl", "academic license", "academic free license", "1.2 2.0 2.1 3.0"),
    ("osl", "open software license", "open software license", "1.0 2.0 2.1 3.0"),
    ("ecl", "educational community", "educational community license", "1.0 2.0"),
    ("bsl", "boost license", "boost software license", "1.0"),
    ("zlib", "zlib license", "zlib (?:libpng )?license", ""),
    ("libpng", "libpng license", "libpng license", ""),
    ("curl", "curl license", "curl license", ""),
    ("openssl", "openssl|ssleay license", "(?:openssl|ssleay) license", ""),
    ("postgresql", "postgresql license", "postgresql license", ""),
    ("psf", "python|psf license", "(?:python software foundation|psf) license", "2.0"),
    ("php", "php license", "php license", "3.0 3.01"),
    ("ruby", "ruby license", "ruby (?:s )?license", ""),
    ("vim", "vim license", "vim license", ""),
    ("tcl", "tcl license", "tcl tk license", ""),
    ("zpl", "zope license", "zope public license(?: zpl)?", "2.0 2.1"),
    ("oldap", "openldap license", "openldap public license", "2.8"),
    (
        "ncsa",
        "ncsa license",
        "(?:university of illinois )?ncsa open source license",
        "",
    ),
    ("upl", "universal permissive", "universal permissive license(?: upl)?", "1.0"),
    ("blueoak", "oak license", "blue oak model license", "1.0.0"),
    ("mulanpsl", "mulan", "mulan (?:psl|permissive software license)", "1.0 2.0"),
    ("ms-pl", "microsoft public license", "microsoft public license", ""),
    ("ms-rl", "microsoft reciprocal", "microsoft reciprocal license", ""),
    ("apsl", "apple source license", "apple public source license", "1.2 2.0"),
    ("spl", "sun public license", "sun public license", "1.0"),
    ("qpl", "q public license", "q public license", "1.0"),
    ("rpl", "reciprocal public", "reciprocal public license", "1.1 1.5"),
    ("erlpl", "erlang license", "erlang public license", "1.1"),
    ("lppl", "latex license", "latex project public license", "1.2 1.3c"),
    ("nasa", "nasa agreement", "nasa open source agreement", "1.3"),
    ("sleepycat", "sleepycat", "sleepycat (?:public )?license", ""),
    (
        "w3c",
        "w3c license",
        "w3c software (?:and document )?(?:notice and )?license",
        "",
    ),
    ("unicode", "unicode license", "unicode (?:inc )?license(?: agreement)?", "3.0"),
    ("ofl", "font license", "(?:sil )?open font license", "1.0 1.1"),
    ("ftl", "freetype license", "freetype (?:project )?license", ""),
    ("unlicense", "unlicense", "the unlicense|unlicense org", ""),
    ("wtfpl", "wtfpl", "wtfpl", ""),
    ("beerware", "beerware|beer license", "beer ?ware license", ""),
    ("hippocratic", "hippocratic license", "hippocratic license", "2.1 3.0"),
    ("sspl", "server side license", "server side public license", "1.0"),
    ("busl", "business source license", "business source license", "1.1"),
    ("elastic", "elastic license", "elastic license", "2.0"),
    ("fsl", "functional source license", "functional source license", "1.1"),
    ("commons-clause", "commons clause", "commons clause(?: license condition)?", ""),
    ("polyform-noncommercial", "polyform", "polyform noncommercial license", "1.0.0"),
    ("polyform-small-business", "polyform", "polyform small business license", "1.0.0"),
    ("openrail", "openrail|rail", "open ?rail m|responsible ai license rail", ""),
    ("odbl", "database|odbl", "open database license(?: odbl)?|odbl", "1.0"),
    (
        "odc-by",
        "data commons attribution",
        "open data commons attribution license",
        "1.0",
    ),
    ("pddl", "dedication license", "public domain dedication (?:and )?license", "1.0"),
    (
        "cdla-permissive",
        "permissive",
        "(?:community data license agreement|cdla) permissive",
        "1.0 2.0",
    ),
    (
        "cdla-sharing",
        "sharing",
        "(?:community data license agreement|cdla) sharing",
        "1.0",
    ),
    ("ogl", "government license", "open government license", "1.0 2.0 3.0"),
    ("etalab", "ouverte", "license ouverte", "2.0"),
    ("dl-de-by", "datenlizenz", "datenlizenz deutschland namensnennung", "2.0"),
    ("lal", "art license", "free art license|license art libre", "1.2 1.3"),
    ("opubl", "publication license", "open publication license", "1.0"),
    ("cern-ohl", "cern", "cern (?:open hardware license|ohl)", "1.1 1.2 2.0"),
    ("cc0", "cc0|zero", "cc0|(?:cc|creative commons) zero", "1.0"),
    ("cc-pdm", "domain mark", "public domain mark", "1.0"),
)

# (label, keyword from the full name, name pattern, versions) for the GNU licenses.
_GNU_LICENSES = (
    ("gpl", "general", "general public license", "1.0 2.0 3.0"),
    (
        "lgpl",
        "lesser|library",
        "(?:lesser|library) general public license",
        "2.0 2.1 3.0",
    ),
    ("agpl", "affero", "affero general public license", "1.0 3.0"),
    ("gfdl", "documentation", "free documentation license", "1.1 1.2 1.3"),
)

# Creative Commons license terms, their valid combinations, and the published versions.
_CC_TERMS = {
    "by": "attribution",
    "nc": "non ?commercial",
    "sa": "share ?alike",
    "nd": "no ?deriv(?:s|atives|ative works)",
}
_CC_VARIANTS = ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# (label, keywords, pattern) for characteristic phrases from the license text itself.
_LICENSE_TEXT_PHRASES = (
    (
        "mit",
        "hereby charge",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "bsl-1.0",
        "hereby organization",
        "permission is hereby granted free of charge to any person or organization",
    ),
    (
        "isc",
        "distribute fee",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    (
        "hpnd",
        "documentation fee",
        "and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "bsd",
        "redistribution binary",
        "redistribution and use in source and binary forms",
    ),
    (
        "bsd-3-clause",
        "endorse",
        r"neither the name of(?: [^ ]+){1,20} may be used to endorse or promote products",
    ),
    (
        "bsd-4-clause",
        "advertising mentioning",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("fsfap", "royalty medium", "are permitted in any medium without royalty"),
    ("artistic-or-gpl", "perl", "under the same terms as perl(?: 5)? itself"),
    ("apache-2.0", "apache org", "apache org licenses license 2 0"),
    ("mpl-2.0", "mozilla mpl", "mozilla org mpl 2 0"),
    ("epl-2.0", "eclipse epl", "eclipse org legal epl 2 0"),
    ("mit", "opensource mit", "opensource org licenses? mit"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero 1 0"),
    ("cc-pdm-1.0", "creativecommons", "creativecommons org publicdomain mark 1 0"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("llvm-exception", "llvm", "llvm exceptions?"),
    ("gcc-exception", "gcc runtime", "gcc runtime library exception"),
)

# License identifiers recognized in SPDX tags. GNU and Creative Commons identifiers have their own rules.
_SPDX_LICENSE_IDS = """
    mit mit-0 isc 0bsd bsd-2-clause bsd-3-clause bsd-4-clause apache-1.1 apache-2.0 mpl-1.1 mpl-2.0 epl-1.0 epl-2.0
    cddl-1.0 eupl-1.2 artistic-2.0 bsl-1.0 zlib unlicense cc0-1.0 ofl-1.1 ms-pl upl-1.0 busl-1.1 sspl-1.0
""".split()
# SPDX exception identifiers, which follow the WITH operator in a license expression.
_SPDX_EXCEPTION_IDS = """
    autoconf-exception-3.0 bison-exception-2.2 classpath-exception-2.0 font-exception-2.0 gcc-exception-3.1
    linux-syscall-note llvm-exception
""".split()


def _version_pattern(version: str) -> str:
    """Build a version suffix regex: "2.0" also matches "v2" and "version 2", but not the start of "2.1"."""
    digits = version.replace(".", " ")
    return "(?:version |v |v)?" + (
        rf"{digits[:-2]}(?: 0|(?! \d ))" if version.endswith(".0") else digits
    )


def _named_license_signatures() -> Iterator[Signature]:
    for label, keywords, name, versions in _NAMED_LICENSES:
        yield Signature(label, keywords, name, NAME)
        for version in versions.split():
            yield Signature(
                f"{label}-{version}",
                keywords,
                f"(?:{name}) {_version_pattern(version)}",
                VERSIONED,
            )


def _gnu_signatures() -> Iterator[Signature]:
    published_by = "(?: as published by the free software foundation)?(?: either)?"
    or_later = "(?: of the license)? or (?:at your option )?(?:any )?(?:later|newer)(?: version)?"
    for label, keyword, name, versions in _GNU_LICENSES:
        yield Signature(
            label, f"{keyword}|{label}", f"(?:gnu )?(?:{name}|{label})", MENTION
        )
        for version in versions.split():
            keywords = f"{keyword}|{label}|{label}{version[0]}|{label}v{version[0]}"
            pattern = f"(?:gnu )?(?:{name}(?: {label})?{published_by} |{label} |{label}(?=v?\\d)){_version_pattern(version)}"
            yield Signature(f"{label}-{version}", keywords, pattern, VERSIONED)
            yield Signature(
                f"{label}-{version}-only", keywords, f"{pattern} only", VERSIONED
            )
            yield Signature(
                f"{label}-{version}-or-later", keywords, pattern + or_later, VERSIONED
            )


def _creative_commons_signatures() -> Iterator[Signature]:
    keywords = "cc|commons|creativecommons"
    for variant in _CC_VARIANTS:
        label = f"cc-{variant.replace(' ', '-')}"
        long_form = " ".join(map(_CC_TERMS.get, variant.split()))
        name = f"(?:cc|creative commons|creativecommons org licenses) (?:{variant}|{long_form})"
        yield Signature(label, keywords, name, NAME)
        for version in _CC_VERSIONS:
            yield Signature(
                f"{label}-{version}",
                keywords,
                f"{name}(?: license)? {_version_pattern(version)}",
                VERSIONED,
            )


def _spdx_signatures() -> Iterator[Signature]:
    """Yield signatures for SPDX identifiers at the start of a tag or later in its expression.

    Identifiers with a dotted version number are unambiguous, so they also match outside a tag.
    """
    for label in (*_SPDX_LICENSE_IDS, *_SPDX_EXCEPTION_IDS):
        name = re.sub("[-.]", " ", label)
        keyword = name.split()[0]
        if label in _SPDX_LICENSE_IDS:
            yield Signature(label, "spdx", f"spdx license identifier {name}", TAG)
        yield Signature(
            label,
            keyword,
            name,
            TAG,
            after="spdx license identifier .{1,120} (?:or|and|with)",
        )
        if "." in label:
            yield Signature(label, keyword, name, VERSIONED)


def _add_spelling_variants(signatures: Iterable[Signature]) -> Iterator[Signature]:
    for signature in signatures:
        keyword_groups = (
            sorted({*words, *(word.replace("license", "licence") for word in words)})
            for words in signature.gate
        )
        pattern = signature.pattern.replace("license", "licen[sc]e")
        yield replace(
            signature, keywords=" ".join(map("|".join, keyword_groups)), pattern=pattern
        )


def _catalog_signatures() -> Iterator[Signature]:
    yield from _spdx_signatures()
    yield from (Signature(*phrase, WORDING) for phrase in _LICENSE_TEXT_PHRASES)
    yield from _gnu_signatures()
    yield from _creative_commons_signatures()
    yield from _named_license_signatures()
    yield from (Signature(*statement, MENTION) for statement in _COPYRIGHT_STATEMENTS)


SIGNATURES = (*BASE_PHRASES, *_add_spelling_variants(_catalog_signatures()))

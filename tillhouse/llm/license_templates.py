"""Notice templates for common licenses."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product


@dataclass(frozen=True)
class Template:
    """A license notice and optional keywords that distinguish it from similar ones. A match must contain every keyword."""

    license: str
    text: str
    key_words: str = ""


def _build_declaration_templates(
    license: str, name: str, keywords: str
) -> list[Template]:
    prefixes = (
        "Licensed under",
        "Released under the",
        "This work is licensed under the",
        "Distributed under the terms of the",
    )
    return [Template(license, f"{prefix} {name}", keywords) for prefix in prefixes]


# Licenses that are declared by name: SPDX identifier, common name and keywords.
_NAMED_LICENSES = (
    ("Apache-2.0", "Apache License, Version 2.0", "apache 2"),
    ("MIT", "MIT License", "mit license"),
    ("BSD-2-Clause", "BSD 2-Clause License", "bsd 2"),
    ("BSD-3-Clause", "BSD 3-Clause License", "bsd 3"),
    ("MPL-2.0", "Mozilla Public License, Version 2.0", "mozilla 2"),
    ("GPL-2.0", "GNU General Public License, version 2", "gnu general 2"),
    ("GPL-3.0", "GNU General Public License, version 3", "gnu general 3"),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1", "lesser gnu 2 1"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3", "lesser gnu 3"),
    ("AGPL-3.0", "GNU Affero General Public License, version 3", "affero gnu 3"),
    ("CC0-1.0", "CC0 1.0", "cc0"),
)
# Creative Commons conditions other than attribution, with their common spellings and valid combinations.
_CC_CONDITIONS = {
    "NC": ("NonCommercial", "Non-Commercial"),
    "SA": ("ShareAlike", "Share Alike"),
    "ND": ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"),
}
_CC_COMBINATIONS = ((), ("SA",), ("ND",), ("NC",), ("NC", "SA"), ("NC", "ND"))
# Standard GNU license headers: SPDX identifier, qualifier and version.
_GNU_HEADERS = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.0", "Library ", "2"),
    ("LGPL-2.1", "Lesser ", "2.1"),
    ("LGPL-3.0", "Lesser ", "3"),
    ("AGPL-3.0", "Affero ", "3"),
)
# Words that indicate a different license, so a match must not skip them next to the license name.
QUALIFIERS = frozenset(
    "affero lesser library nc nd sa non noncommercial commercial sharealike alike noderivs noderivatives".split()
)
# Words that may appear within a license name without changing which license it refers to.
FILLER_WORDS = frozenset("the software public license licence version v".split())
# Words that negate a notice when they appear in or just before it; "t" is the last token of "isn't".
NEGATIONS = frozenset("not never longer t".split())
# Clauses of the short licenses.
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so, subject to the following conditions"
)
_MIT_CONDITION = (
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    "the Software."
)
_MIT_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO '
    "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
    "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
    "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
    "DEALINGS IN THE SOFTWARE."
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted"
)
_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies."
_ISC_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING '
    "ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
    "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR "
    "PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION "
    "WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer."
)
_BSD_BINARY = (
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the following "
    "acknowledgement: This product includes software developed by"
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED '
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
    "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
    "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
    "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER "
    "CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR "
    "OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH "
    "DAMAGE."
)
# Grant clauses of licenses that are usually quoted verbatim, in their official wording.
_VERBATIM_TEMPLATES = (
    Template(
        "LicenseRef-All-Rights-Reserved", "All rights reserved.", "reserved all rights"
    ),
    Template("MIT", _MIT_GRANT),
    Template("ISC", f"{_ISC_GRANT}, {_ISC_CONDITION}"),
    Template("BSD", _BSD_GRANT),
    Template(
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        "apache 2",
    ),
    *(
        Template(
            f"{license}-or-later",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            f"{qualifier}General Public License as published by the Free Software Foundation, either version {version} "
            "of the License, or (at your option) any later version.",
            f"gnu {qualifier}general {version}",
        )
        for license, qualifier, version in _GNU_HEADERS
    ),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
        "unencumbered",
    ),
)


def _build_cc_templates() -> list[Template]:
    templates = []
    for conditions, version in product(_CC_COMBINATIONS, (3, 4)):
        short_name = "-".join(("BY", *conditions))
        license = f"CC-{short_name}-{version}.0"
        templates += _build_declaration_templates(
            license, f"CC {short_name} {version}.0", f"cc {short_name} {version}"
        )
        for spellings in product(*map(_CC_CONDITIONS.get, conditions)):
            full_name = "-".join(("Attribution", *spellings))
            sentence = f"This work is licensed under a Creative Commons {full_name} {version}.0 License"
            templates.append(
                Template(license, sentence, f"commons {full_name} {version}")
            )
    return templates


_NOTICE_TEMPLATES = (
    *(
        template
        for named_license in _NAMED_LICENSES
        for template in _build_declaration_templates(*named_license)
    ),
    *_build_cc_templates(),
    *_VERBATIM_TEMPLATES,
)
_SPDX_TEMPLATES = (
    Template(license, f"SPDX-License-Identifier: {license}", f"spdx {license}")
    for license in sorted(
        {template.license for template in _NOTICE_TEMPLATES}
        | {"0BSD", "BSD-4-Clause", "MIT-0"}
    )
)
TEMPLATES = (*_NOTICE_TEMPLATES, *_SPDX_TEMPLATES)
# Full texts distinguish licenses with the same opening. A full-text match takes precedence over its grant clause.
FULL_TEXT_TEMPLATES = (
    Template("MIT", f"{_MIT_GRANT}: {_MIT_CONDITION} {_MIT_DISCLAIMER}"),
    Template("ISC", f"{_ISC_GRANT}, {_ISC_CONDITION} {_ISC_DISCLAIMER}"),
    Template("0BSD", f"{_ISC_GRANT}. {_ISC_DISCLAIMER}"),
    Template("BSD-2-Clause", f"{_BSD_GRANT} {_BSD_BINARY} {_BSD_DISCLAIMER}"),
    Template(
        "BSD-3-Clause",
        f"{_BSD_GRANT} {_BSD_BINARY} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ),
    Template(
        "BSD-4-Clause",
        f"{_BSD_GRANT} {_BSD_BINARY} {_BSD_ADVERTISING} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ),
)
ALL_TEMPLATES = (*TEMPLATES, *FULL_TEXT_TEMPLATES)

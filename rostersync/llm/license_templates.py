"""Default templates for license detection: short license texts, standard headers and one-line notices."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

# Ordered from lowest to highest precedence. "reserved" applies only when no license grant is found with it.
CATEGORIES = ("reserved", "public-domain", "permissive", "copyleft", "restricted")


class LicenseTemplate(NamedTuple):
    """A reference text to match, with the SPDX identifier and category of its license."""

    license: str
    category: str
    text: str


# SPDX identifier -> (category, *names used in license notices).
_SOFTWARE_LICENSES = {
    "AGPL-3.0": (
        "copyleft",
        "GNU Affero General Public License, version 3",
        "GNU AGPL v3",
        "AGPLv3",
    ),
    "Apache-2.0": (
        "permissive",
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("permissive", "BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("permissive", "BSD 3-Clause License", "New BSD License"),
    "BSL-1.0": ("permissive", "Boost Software License, Version 1.0"),
    "EPL-2.0": ("copyleft", "Eclipse Public License 2.0"),
    "GFDL-1.3": ("copyleft", "GNU Free Documentation License, Version 1.3"),
    "GPL-1.0-or-later": ("copyleft", "GNU General Public License", "GNU GPL"),
    "GPL-2.0": (
        "copyleft",
        "GNU General Public License, version 2",
        "GNU GPL v2",
        "GPLv2",
    ),
    "GPL-3.0": (
        "copyleft",
        "GNU General Public License, version 3",
        "GNU GPL v3",
        "GPLv3",
    ),
    "ISC": ("permissive", "ISC License"),
    "LGPL-2.0": ("copyleft", "GNU Library General Public License, version 2"),
    "LGPL-2.1": ("copyleft", "GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": ("copyleft", "GNU Lesser General Public License, version 3"),
    "MIT": ("permissive", "MIT License"),
    "MPL-2.0": (
        "copyleft",
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License 2.0",
    ),
    "Unlicense": ("public-domain", "Unlicense"),
    "Zlib": ("permissive", "zlib License"),
}

# Creative Commons conditions -> (category, full name).
_CREATIVE_COMMONS = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-ND": ("restricted", "Attribution-NoDerivatives"),
    "BY-NC": ("restricted", "Attribution-NonCommercial"),
    "BY-NC-SA": ("restricted", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("restricted", "Attribution-NonCommercial-NoDerivatives"),
}

# Official texts of short licenses and standard file headers, with copyright lines omitted.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""
_UNLICENSE_OPENING = (
    "This is free and unencumbered software released into the public domain."
)
_GNU_HEADER = """
you can redistribute it and/or modify it under the terms of the {name} as published by the Free Software Foundation,
either {version} of the License, or (at your option) any later version.
"""


def default_templates() -> list[LicenseTemplate]:
    """Return the built-in templates. Extend the list to detect other licenses or the full text of long ones."""
    return [
        LicenseTemplate("MIT", "permissive", _MIT),
        LicenseTemplate("ISC", "permissive", _ISC),
        LicenseTemplate("BSD-2-Clause", "permissive", _BSD.format(third_clause="")),
        LicenseTemplate(
            "BSD-3-Clause", "permissive", _BSD.format(third_clause=_NO_ENDORSEMENT)
        ),
        LicenseTemplate("Apache-2.0", "permissive", _APACHE_HEADER),
        LicenseTemplate("Unlicense", "public-domain", _UNLICENSE_OPENING),
        LicenseTemplate("CC0-1.0", "public-domain", "CC0 1.0"),
        LicenseTemplate(
            "LicenseRef-All-Rights-Reserved", "reserved", "All rights reserved."
        ),
        *_notice_templates(),
    ]


def _notice_templates() -> Iterator[LicenseTemplate]:
    for spdx_id, (category, *names) in _SOFTWARE_LICENSES.items():
        yield LicenseTemplate(spdx_id, category, f"SPDX-License-Identifier: {spdx_id}")
        for prefix, name in product(("under the", "under the terms of the"), names):
            yield LicenseTemplate(spdx_id, category, f"{prefix} {name}")
        name, _, version = names[0].partition(", ")
        if name.endswith("General Public License") and version:
            yield LicenseTemplate(
                spdx_id, category, _GNU_HEADER.format(name=name, version=version)
            )
    for (conditions, (category, name)), version in product(
        _CREATIVE_COMMONS.items(), ("2.0", "3.0", "4.0")
    ):
        for text in (
            f"CC {conditions} {version}",
            f"Creative Commons {name} {version}",
        ):
            yield LicenseTemplate(f"CC-{conditions}-{version}", category, text)

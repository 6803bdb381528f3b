"""Licence texts, standard file headers and one-line notices, keyed by SPDX identifier."""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = ("public domain", "permissive", "weak copyleft", "copyleft", "restricted")
PUBLIC_DOMAIN, PERMISSIVE, WEAK_COPYLEFT, COPYLEFT, RESTRICTED = CATEGORIES


class KnownLicense(NamedTuple):
    """One text variant of a licence, without copyright lines. Paragraphs are separated by blank lines."""

    license_id: str
    category: str
    text: str


class KnownDigest(NamedTuple):
    """A licence identified only by the ``canonical_digest`` of its full text."""

    license_id: str
    category: str
    digest: str


Catalog = Sequence[KnownLicense | KnownDigest]

ALL_RIGHTS_RESERVED = KnownLicense(
    "LicenseRef-All-Rights-Reserved", RESTRICTED, "All rights reserved."
)

# Maps each SPDX identifier to its category, followed by the aliases used in licence notices.
_LICENSES = {
    "0BSD": (PERMISSIVE, "Zero-Clause BSD"),
    "AGPL-3.0": (COPYLEFT, "AGPLv3", "GNU Affero General Public License, version 3"),
    "Apache-2.0": (PERMISSIVE, "Apache License 2.0", "Apache License, Version 2.0"),
    "Artistic-1.0-Perl": (WEAK_COPYLEFT, "Perl Artistic License"),
    "BSD-2-Clause": (PERMISSIVE, "2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": (PERMISSIVE, "3-Clause BSD", "New BSD"),
    "CC0-1.0": (PUBLIC_DOMAIN, "CC0", "CC0 1.0 Universal"),
    "GFDL-1.2": (COPYLEFT, "GNU Free Documentation License, version 1.2"),
    "GFDL-1.3": (COPYLEFT, "GNU Free Documentation License, version 1.3"),
    "GPL-1.0": (COPYLEFT, "GPLv1", "GNU General Public License, version 1"),
    "GPL-2.0": (
        COPYLEFT,
        "GPLv2",
        "GNU GPL v2",
        "GNU General Public License, version 2",
    ),
    "GPL-3.0": (
        COPYLEFT,
        "GPLv3",
        "GNU GPL v3",
        "GNU General Public License, version 3",
    ),
    "ISC": (PERMISSIVE,),
    "LGPL-2.0": (
        WEAK_COPYLEFT,
        "LGPLv2",
        "GNU Library General Public License, version 2",
    ),
    "LGPL-2.1": (
        WEAK_COPYLEFT,
        "LGPLv2.1",
        "GNU Lesser General Public License, version 2.1",
    ),
    "LGPL-3.0": (
        WEAK_COPYLEFT,
        "LGPLv3",
        "GNU Lesser General Public License, version 3",
    ),
    "MIT": (PERMISSIVE, "MIT License (MIT)"),
    "MPL-1.1": (
        WEAK_COPYLEFT,
        "Mozilla Public License 1.1",
        "Mozilla Public License, version 1.1",
    ),
    "MPL-2.0": (
        WEAK_COPYLEFT,
        "Mozilla Public License 2.0",
        "Mozilla Public License, version 2.0",
    ),
    "Unlicense": (PUBLIC_DOMAIN,),
    "Zlib": (PERMISSIVE,),
}
_CREATIVE_COMMONS = {
    "BY": (PERMISSIVE, "Attribution"),
    "BY-SA": (COPYLEFT, "Attribution-ShareAlike"),
    "BY-ND": (RESTRICTED, "Attribution-NoDerivatives"),
    "BY-NC": (RESTRICTED, "Attribution-NonCommercial"),
    "BY-NC-SA": (RESTRICTED, "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": (RESTRICTED, "Attribution-NonCommercial-NoDerivatives"),
}
_LICENSES |= {
    f"CC-{terms}-{version}": (
        category,
        *(f"Creative Commons {name} {version}{suffix}" for suffix in ("", f" {scope}")),
    )
    for terms, (category, name) in _CREATIVE_COMMONS.items()
    for version, scope in (("3.0", "Unported"), ("4.0", "International"))
}
_SUBJECTS = ("work", "file", "project", "software", "code", "program")

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

{endorsement}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software.
If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.

3. This notice may not be removed or altered from any source distribution."""

_UNLICENSE_OPENING = (
    "This is free and unencumbered software released into the public domain."
)

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} Public License as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} Public License for more details.

You should have received a copy of the GNU {name} Public License along with this program. If not, see
<https://www.gnu.org/licenses/>."""

LICENSE_TEXTS = {
    "0BSD": _ISC.format(condition=""),
    "AGPL-3.0": _GNU_HEADER.format(name="Affero General", version=3),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD.format(endorsement=""),
    "BSD-3-Clause": _BSD.format(endorsement=_BSD_ENDORSEMENT),
    "GPL-2.0": _GNU_HEADER.format(name="General", version=2),
    "GPL-3.0": _GNU_HEADER.format(name="General", version=3),
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "LGPL-3.0": _GNU_HEADER.format(name="Lesser General", version=3),
    "MIT": _MIT,
    "MPL-2.0": _MPL_HEADER,
    "Unlicense": _UNLICENSE_OPENING,
    "Zlib": _ZLIB,
}

# Canonical digests of the long licences, computed from the texts that Debian ships. The second digest, if any, covers
# the text up to "END OF TERMS AND CONDITIONS", since many projects omit the appendix.
LONG_TEXT_DIGESTS = {
    "Apache-2.0": (
        "9d17d09ee49be7fefa8018e47a2111eea0eb3ff57bc916b90362a4fa49669dd5",
        "eba3b1c800b4c59939b8fff04f91a116171d4dc89a79e1cdd2939fcce8d1ff10",
    ),
    "Artistic-1.0-Perl": (
        "e6a9745e82046b2d2ceaa423b9f00093bf398fc1afc093bc69ecfd125444a068",
    ),
    "CC0-1.0": ("b721575ca5fb1bf68a95a5bfbee82f7452e409712204268fb6af0fa054b2d22a",),
    "GFDL-1.2": ("7f23da36bd530a94196084104523d667840cad10668bc6eeb6259a94470935c4",),
    "GFDL-1.3": ("3e06188912f380184d42128c682e132b57d2cd48a6800613fe2b04a76cb482ed",),
    "GPL-1.0": (
        "8daa9de8fae3d292c95eaa0b44526a6974b7b08f042e93dbe2eee6ea00c834ac",
        "d66848f66ef3477ffb27587c5dbdb27e72bec7841a765d1dd16d90572baa32c8",
    ),
    "GPL-2.0": (
        "574a76f1a2b6ee53c2886f83cdbece179a0cc7a84c73c4bc5662166017248788",
        "62825bf6b7dad28660f64f86e18acbabff5082c6c485d2cf003f8b3bd6324a7b",
    ),
    "GPL-3.0": (
        "dbed971556a35dc0821e6a445f0677b87e9305e8a32178570a30686586fa73e3",
        "0d4adfa22599af30bd6ca61be4016f1a3f24cd8ee938c3df9c41e643633819dc",
    ),
    "LGPL-2.0": (
        "fd835ac95829e47a2e7ca6bb70093bb10862055557ea9748264c7d6e05519211",
        "9717686b6e5807558d0879cab6ad123710f0f91ee34326cab04fbbe2e618abad",
    ),
    "LGPL-2.1": (
        "2dc81aa2abffce34e63c9d0afdc1586af6d1b139890903d5b7aeeb1078ba3767",
        "bde87bdcf1ea77c3ae18885ebdd7e6afae75b12be23ad19e69abe012db45e744",
    ),
    "LGPL-3.0": ("b71725bbf49d51a998bd1759e9bc8c23683cbb84c58b3279aa1c5919e21bea59",),
    "MPL-1.1": ("95eca212fb947922ee77f794fbc9f789838011202055e7f7072c734f20fc8cb9",),
    "MPL-2.0": ("78d7818a7d2babcccb99f66b300f4416d7336deb262526fdddfb0b5a93c967fe",),
}


def known_licenses() -> Catalog:
    """Build the default catalog: short texts with and without titles, long-text digests, and notices for each name."""
    catalog = [ALL_RIGHTS_RESERVED]
    prefixes = ["", *(f"This {subject} is " for subject in _SUBJECTS)]
    for license_id, (category, *aliases) in _LICENSES.items():
        titles = [
            "".join(parts)
            for parts in product(
                ("", "the ", "a "), (license_id, *aliases), ("", " License")
            )
        ]
        variants = [
            f"SPDX-License-Identifier: {license_id}{suffix}"
            for suffix in ("", "-only", "-or-later")
        ]
        variants += [
            f"{prefix}licensed under {title}"
            for prefix, title in product(prefixes, titles)
        ]
        if text := LICENSE_TEXTS.get(license_id):
            variants += [text, *(f"{title}\n\n{text}" for title in titles)]
        catalog += [KnownLicense(license_id, category, variant) for variant in variants]
        catalog += [
            KnownDigest(license_id, category, digest)
            for digest in LONG_TEXT_DIGESTS.get(license_id, ())
        ]
    return catalog

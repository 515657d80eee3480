"""Published texts and standard notices of common licenses, keyed by SPDX identifier."""

from importlib.resources import files

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software.
"""
ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
BSD_NO_CLAUSE = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
"""
BSD_TWO_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""
BSD_AUTHOR_CLAUSE = """
3. The name of the author may not be used to endorse or promote products derived from this software without specific
prior written permission.
"""
BSD_ADVERTISING_CLAUSE = """
3. All advertising materials mentioning features or use of this software must display the following acknowledgement:
This product includes software developed by
"""
JSON_CLAUSE = "The Software shall be used for Good, not Evil."
ZLIB_DISCLAIMER = """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software.
"""
ZLIB = """
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter
it and redistribute it freely, subject to the following restrictions: 1. The origin of this software must not be
misrepresented; you must not claim that you wrote the original software.
"""
APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
"""
GNU_HEADER = """
is free software: you can redistribute it and/or modify it under the terms of the GNU {name} License as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""
MOZILLA_HEADER = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
OLD_MOZILLA_HEADER = (
    "The contents of this file are subject to the Mozilla Public License Version 1.1"
)
UNLICENSE = "This is free and unencumbered software released into the public domain."

# Opening text of each long license. Copies often omit the appendix that contains the license notice.
LICENSE_OPENINGS = {
    "Apache-2.0": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "Artistic-1.0": "The Artistic License Preamble The intent of this document is to state the conditions",
    "BSL-1.0": "Boost Software License - Version 1.0 - August 17th, 2003",
    "CC0-1.0": "Creative Commons Legal Code CC0 1.0 Universal",
    "GPL-1.0": "GNU GENERAL PUBLIC LICENSE Version 1, February 1989",
    "GPL-2.0": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-2.0": "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "AGPL-3.0": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "MPL-1.1": "MOZILLA PUBLIC LICENSE Version 1.1 1. Definitions.",
    "MPL-2.0": "Mozilla Public License Version 2.0 1. Definitions",
    "PSF-2.0": "PYTHON SOFTWARE FOUNDATION LICENSE VERSION 2 1. This LICENSE AGREEMENT is between",
}
GNU_LICENSES = {
    "GPL-2.0": ("General Public", "2"),
    "GPL-3.0": ("General Public", "3"),
    "LGPL-2.1": ("Lesser General Public", "2.1"),
    "LGPL-3.0": ("Lesser General Public", "3"),
    "AGPL-3.0": ("Affero General Public", "3"),
}
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# License names as they appear after phrases such as "licensed under" or "released under".
LICENSE_NAMES = (
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Apache-2.0", "the Apache License 2.0"),
    ("MPL-2.0", "the Mozilla Public License 2.0"),
    ("BSL-1.0", "the Boost Software License, Version 1.0"),
    ("EPL-1.0", "the Eclipse Public License v1.0"),
    ("EPL-2.0", "the Eclipse Public License 2.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *(
        (spdx, f"the GNU {name} License, version {version}")
        for spdx, (name, version) in GNU_LICENSES.items()
    ),
    *(
        (f"CC-{terms}-{version}", f"CC {terms} {version}")
        for terms in CREATIVE_COMMONS_TERMS
        for version in ("3.0", "4.0")
    ),
)

TEMPLATES = (
    ("MIT", MIT),
    ("ISC", ISC),
    ("BSD-2-Clause", BSD_TWO_CLAUSES),
    ("BSD-3-Clause", BSD_TWO_CLAUSES + BSD_THIRD_CLAUSE),
    ("BSD-3-Clause", BSD_TWO_CLAUSES + BSD_AUTHOR_CLAUSE),
    ("BSD-4-Clause", BSD_TWO_CLAUSES + BSD_ADVERTISING_CLAUSE),
    ("JSON", MIT + JSON_CLAUSE),
    ("0BSD", BSD_NO_CLAUSE),
    ("Zlib", ZLIB),
    ("Zlib", ZLIB_DISCLAIMER + ZLIB),
    ("Apache-2.0", APACHE_HEADER),
    ("MPL-1.1", OLD_MOZILLA_HEADER),
    ("MPL-2.0", MOZILLA_HEADER),
    ("Unlicense", UNLICENSE),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    *(
        (spdx, GNU_HEADER.format(name=name, version=version))
        for spdx, (name, version) in GNU_LICENSES.items()
    ),
    *(
        (f"CC-{terms}-4.0", f"Creative Commons {name} 4.0")
        for terms, name in CREATIVE_COMMONS_TERMS.items()
    ),
    *LICENSE_OPENINGS.items(),
    *(
        (spdx, f"{grant} {name}")
        for spdx, name in LICENSE_NAMES
        for grant in ("under", "under the terms of")
    ),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in dict(LICENSE_NAMES)),
)

MIT_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""
BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
ZLIB_REST = """
If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required. 2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the
original software. 3. This notice may not be removed or altered from any source distribution.
"""
APACHE_HEADER_REST = """
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""
GNU_HEADER_REST = """
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} License for more details. You
should have received a copy of the GNU {name} License along with this program. If not, see
<https://www.gnu.org/licenses/>.
"""
MOZILLA_HEADER_REST = """
If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""
OLD_MOZILLA_HEADER_REST = """
(the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License
at http://www.mozilla.org/MPL/ Software distributed under the License is distributed on an "AS IS" basis, WITHOUT
WARRANTY OF ANY KIND, either express or implied. See the License for the specific language governing rights and
limitations under the License.
"""
PUBLISHED_TEXTS = {
    file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
    for file in (files(__package__) / "license_files").iterdir()
}
CONTINUATIONS = {
    MIT: MIT_DISCLAIMER,
    MIT + JSON_CLAUSE: MIT_DISCLAIMER,
    ISC: ISC_DISCLAIMER,
    BSD_NO_CLAUSE: ISC_DISCLAIMER.partition("ALL WARRANTIES")[2],
    **{
        BSD_TWO_CLAUSES + clause: BSD_DISCLAIMER
        for clause in ("", BSD_THIRD_CLAUSE, BSD_AUTHOR_CLAUSE)
    },
    BSD_TWO_CLAUSES
    + BSD_ADVERTISING_CLAUSE: f"the organization.{BSD_THIRD_CLAUSE.replace('3', '4')}{BSD_DISCLAIMER}",
    ZLIB: ZLIB_REST,
    ZLIB_DISCLAIMER + ZLIB: ZLIB_REST,
    APACHE_HEADER: APACHE_HEADER_REST,
    MOZILLA_HEADER: MOZILLA_HEADER_REST,
    OLD_MOZILLA_HEADER: OLD_MOZILLA_HEADER_REST,
    **{
        GNU_HEADER.format(name=name, version=version): GNU_HEADER_REST.format(name=name)
        for name, version in GNU_LICENSES.values()
    },
}
# Maps each template that covers only the opening of a license to the full text.
FULL_TEXTS = {
    **{opening: opening + rest for opening, rest in CONTINUATIONS.items()},
    **{
        opening: PUBLISHED_TEXTS[spdx]
        for spdx, opening in LICENSE_OPENINGS.items()
        if spdx in PUBLISHED_TEXTS
    },
    UNLICENSE: PUBLISHED_TEXTS["Unlicense"],
}

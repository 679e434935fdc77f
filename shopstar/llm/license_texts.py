"""Licence texts and notices that documents carry word for word.

Long texts are files of the folder ``licenses``. AGPL-3.0 and the CC-BY family are known by
their notices alone.
"""

from __future__ import annotations

from importlib.resources import files
from itertools import product

WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""
ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""
BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software."""
ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

TEXTS = (
    ("MIT", f"{MIT_GRANT}\n{WARRANTY}"),
    ("MIT", f"MIT License\n{MIT_GRANT}\n{WARRANTY}"),
    ("MIT", f"The MIT License (MIT)\n{MIT_GRANT}\n{WARRANTY}"),
    ("ISC", f"{ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n{ISC_WARRANTY}"),
    ("ISC", f"ISC License\n{ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n{ISC_WARRANTY}"),
    ("0BSD", f"{ISC_GRANT}.\n{ISC_WARRANTY}"),
    ("BSD-2-Clause", f"{BSD_TERMS}\n{BSD_WARRANTY}"),
    ("BSD-2-Clause", f"BSD 2-Clause License\n{BSD_TERMS}\n{BSD_WARRANTY}"),
    ("BSD-3-Clause", f"{BSD_TERMS}\n{BSD_NAMES}\n{BSD_WARRANTY}"),
    ("BSD-3-Clause", f"BSD 3-Clause License\n{BSD_TERMS}\n{BSD_NAMES}\n{BSD_WARRANTY}"),
    ("Apache-2.0", APACHE_HEADER),
)

#: Names by which notices call a licence.
NAMES = {
    "MIT": ("MIT License", "MIT"),
    "ISC": ("ISC License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "BSD-2-Clause"),
    "BSD-3-Clause": ("BSD 3-Clause License", "BSD-3-Clause"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL-2.0"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU General Public License v2.0", "GPL-2.0"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU General Public License v3.0", "GPL-3.0"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPL-3.0"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPL-3.0"),
    "CC0-1.0": ("CC0 1.0", "Creative Commons Zero 1.0"),
    **{f"CC-{kind}-4.0": (f"CC {kind} 4.0", f"Creative Commons {kind} 4.0", f"CC-{kind}-4.0") for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")},
}
OPENINGS = ("Licensed under", "Released under", "Distributed under", "Published under", "Available under")
#: Licences are often copied up to this line, without the advice on their use that follows.
LAST_LINE = "END OF TERMS AND CONDITIONS"
SUBJECTS = ("", "This work is ", "This file is ", "This software is ", "This project is ")


def long_texts() -> list[tuple[str, str]]:
    """``(license, text)`` of the long licences, whole and without what follows their terms."""
    texts = [(file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in files(__package__).joinpath("licenses").iterdir() if file.name.endswith(".txt")]
    terms = [(license, text[: text.index(LAST_LINE)]) for license, text in texts if LAST_LINE in text]
    return [*texts, *terms, *((license, text + LAST_LINE) for license, text in terms)]


def known_texts() -> list[tuple[str, str]]:
    """``(license, text)``: the whole texts, and every notice that the names and phrases above make."""
    notices = [
        (license, f"{subject}{opening} {article}{name}")
        for license, names in NAMES.items()
        for name, subject, opening, article in product(names, SUBJECTS, OPENINGS, ("", "the "))
    ]
    identifiers = [(license, f"SPDX-License-Identifier: {license}") for license in NAMES]
    return [*TEXTS, *long_texts(), *notices, *identifiers]

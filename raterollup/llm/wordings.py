"""Wordings of licenses as templates: ``[...]`` may be left out, ``{a-b}`` stands for a to b words of any kind.

Copyright lines differ in every text and come before the wording, so templates begin after them.
Case, punctuation and line breaks don't matter.
"""

_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
is furnished to do so"""

_MIT_CONDITION = """, subject to the following conditions:
The above copyright notice and this permission notice [(including the next paragraph)] shall be included in all copies or
substantial portions of the Software."""

_MIT_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES
OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL {1-12} BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_BSD_START = """
Redistribution and use [of this software] in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
[{1-1}] Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
[{1-1}] Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_ADVERTISING = """
[{1-1}] All advertising materials mentioning features or use of this software must display the following acknowledgement:
This product includes software developed by {1-20}"""

_BSD_NAMES = """
[{1-1}] Neither the name of {1-16} nor the names of [its] [the] [other] [copyright] [holders] contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""

_BSD_WARRANTY = """
THIS SOFTWARE IS PROVIDED BY {1-12} "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {1-12} BE LIABLE FOR ANY
DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_ISC_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS" AND {1-10} DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL {1-10} BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR
ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS
ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

def _gnu(kind: str, version: str) -> str:
    """The notice that the GNU licenses ask for, after the program's name."""
    return f"""
is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} General Public License as published by the Free
Software Foundation, [either] version {version} [of the License] [, or (at your option) any later version].
{{1-8}} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or
FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} General Public License for more details."""


#: Whole license texts, and whole notices where the license itself is kept apart.
TEXTS = {
    "mit": _MIT_GRANT + _MIT_CONDITION + _MIT_WARRANTY,
    "mit-0": _MIT_GRANT + "." + _MIT_WARRANTY,
    "bsd-2": _BSD_START + _BSD_WARRANTY,
    "bsd-3": _BSD_START + _BSD_NAMES + _BSD_WARRANTY,
    "bsd-4": _BSD_START + _BSD_ADVERTISING + _BSD_NAMES + _BSD_WARRANTY,
    "isc": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
that the above copyright notice and this permission notice appear in all copies.""" + _ISC_WARRANTY,
    "0bsd": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.""" + _ISC_WARRANTY,
    "zlib": """
This software is provided 'as-is', without any express or implied warranty. In no event will the {1-2} be held liable for any
damages arising from the use of this software.
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and
redistribute it freely, subject to the following restrictions:
[1.] The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use this
software in a product, an acknowledgment in the product documentation would be appreciated but is not required.
[2.] Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.
[3.] This notice may not be removed or altered from any source distribution.""",
    "boost-1": """
Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying
documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software,
and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject
to the following:
The copyright notices in the Software and this entire statement, including the above license grant, this restriction and the
following disclaimer, must be included in all copies of the Software, in whole or in part, and all derivative works of the Software,
unless such copies or derivative works are solely in the form of machine-executable object code generated by a source language
processor.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE, TITLE AND NON-INFRINGEMENT. IN NO EVENT SHALL THE COPYRIGHT HOLDERS OR ANYONE
DISTRIBUTING THE SOFTWARE BE LIABLE FOR ANY DAMAGES OR OTHER LIABILITY, WHETHER IN CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF
OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "unlicense": """
This is free and unencumbered software released into the public domain.
Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means.
In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all copyright interest in the
software to the public domain. We make this dedication for the benefit of the public at large and to the detriment of our heirs and
successors. We intend this dedication to be an overt act of relinquishment in perpetuity of all present and future rights to this
software under copyright law.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR
THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "wtfpl": """
Everyone is permitted to copy and distribute verbatim or modified copies of this license document, and changing it is allowed as long
as the name is changed.
DO WHAT THE FUCK YOU WANT TO PUBLIC LICENSE
TERMS AND CONDITIONS FOR COPYING, DISTRIBUTION AND MODIFICATION
0. You just DO WHAT THE FUCK YOU WANT TO.""",
    "postgresql": """
Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, and without a written
agreement is hereby granted, provided that the above copyright notice and this paragraph and the following two paragraphs appear in all
copies.
IN NO EVENT SHALL {1-8} BE LIABLE TO ANY PARTY FOR DIRECT, INDIRECT, SPECIAL, INCIDENTAL, OR CONSEQUENTIAL DAMAGES, INCLUDING LOST
PROFITS, ARISING OUT OF THE USE OF THIS SOFTWARE AND ITS DOCUMENTATION, EVEN IF {1-8} HAS BEEN ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
{1-8} SPECIFICALLY DISCLAIMS ANY WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE. THE SOFTWARE PROVIDED HEREUNDER IS ON AN "AS IS" BASIS, AND {1-8} HAS NO OBLIGATIONS TO PROVIDE MAINTENANCE, SUPPORT,
UPDATES, ENHANCEMENTS, OR MODIFICATIONS.""",
    "apache-2": """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may
obtain a copy of the License at {1-1}://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions
and limitations under the License.""",
    "mpl-2": """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at {1-1}://[www.]mozilla.org/MPL/2.0/.""",
    "gpl-2": _gnu("", "2"),
    "gpl-3": _gnu("", "3"),
    "lgpl-2": _gnu("Lesser", "2.1"),
    "lgpl-3": _gnu("Lesser", "3"),
    "agpl-3": _gnu("Affero", "3"),
}

#: Licenses that texts name with a version, by name and first number.
VERSIONED = {
    ("GNU General Public License", "2"): "gpl-2",
    ("GNU General Public License", "3"): "gpl-3",
    ("GNU Lesser General Public License", "2"): "lgpl-2",
    ("GNU Lesser General Public License", "3"): "lgpl-3",
    ("GNU Affero General Public License", "3"): "agpl-3",
    ("Mozilla Public License", "2"): "mpl-2",
}

#: What licenses are called in a line ``SPDX-License-Identifier: ...``.
IDENTIFIERS = {
    "mit": "MIT", "mit-0": "MIT-0", "apache-2": "Apache-2.0", "bsd-2": "BSD-2-Clause", "bsd-3": "BSD-3-Clause", "bsd-4": "BSD-4-Clause",
    "isc": "ISC", "0bsd": "0BSD", "zlib": "Zlib", "boost-1": "BSL-1.0", "unlicense": "Unlicense", "wtfpl": "WTFPL", "postgresql": "PostgreSQL",
    "mpl-2": "MPL-2.0", "gpl-2": "GPL-2.0", "gpl-3": "GPL-3.0", "lgpl-2": "LGPL-2.1", "lgpl-3": "LGPL-3.0", "agpl-3": "AGPL-3.0",
    "cc-by": "CC-BY-4.0", "cc-by-sa": "CC-BY-SA-4.0", "cc-by-nd": "CC-BY-ND-4.0", "cc-by-nc": "CC-BY-NC-4.0",
    "cc-by-nc-sa": "CC-BY-NC-SA-4.0", "cc-by-nc-nd": "CC-BY-NC-ND-4.0", "cc0": "CC0-1.0",
}

#: Creative Commons licenses by what stands between "Attribution" and the version.
CREATIVE_COMMONS = {
    "": "cc-by", "ShareAlike": "cc-by-sa", "Share Alike": "cc-by-sa", "NoDerivatives": "cc-by-nd", "NoDerivs": "cc-by-nd", "NonCommercial": "cc-by-nc",
    "NonCommercial ShareAlike": "cc-by-nc-sa", "NonCommercial NoDerivatives": "cc-by-nc-nd", "NonCommercial NoDerivs": "cc-by-nc-nd",
}


def templates() -> dict[str, str]:
    """All templates with their labels: whole texts, names with a version, identifiers and Creative Commons names."""
    out = {text: label for label, text in TEXTS.items()}
    for (name, number), label in VERSIONED.items():
        out[f"{name} [as published by the Free Software Foundation] [either] [version] [v] {number}"] = label
        out[f"{name} v{number}"] = label
    for label, name in IDENTIFIERS.items():
        out[f"SPDX-License-Identifier: {name}"] = label
    for words, label in CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            out[f"Creative Commons Attribution {words} [License] [Version] {version} [International] [Unported] [Generic] [License]"] = label
        out[f"Creative Commons Attribution {words} License"] = label
    return out

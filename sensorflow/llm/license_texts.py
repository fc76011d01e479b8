"""Wording of licence notices, standard headers and licence texts, by SPDX identifier.

Words in braces name the licence: text without them is not taken for it, however alike the rest is.
Licences of many pages are known by the lines that open them, which every whole copy holds.
"""

from __future__ import annotations

_NAMES = {
    "AGPL-3.0": ["GNU {Affero} General Public License v{3}.0"],
    "Apache-2.0": ["{Apache} License 2.0", "{Apache} License, Version 2.0"],
    "BSD-2-Clause": ["{BSD} {2}-Clause License"],
    "BSD-3-Clause": ["{BSD} {3}-Clause License"],
    "GPL-2.0": ["{GNU} General Public License v{2}.0", "{GNU} General Public License, version {2}"],
    "GPL-3.0": ["{GNU} General Public License v{3}.0", "{GNU} General Public License, version {3}"],
    "ISC": ["{ISC} License"],
    "LGPL-3.0": ["GNU {Lesser} General Public License v{3}.0", "GNU {Lesser} General Public License, version {3}"],
    "MIT": ["{MIT} License"],
    "MPL-2.0": ["{Mozilla} Public License 2.0"],
}
_PHRASES = ["Licensed under the %s", "Released under the %s", "Distributed under the %s", "This project is licensed under the %s",
            "This software is released under the %s", "This project is licensed under the terms of the %s",
            "This project is licensed under the %s - see the LICENSE file for details"]

_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
_BSD_AS_IS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR
BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the %s as published by
the Free Software Foundation, either version {%s} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the %s for more details."""
_GNU_OPENING = """%s Version {%s}, %s Copyright (C) %s Free Software Foundation, Inc. Everyone is permitted to copy and distribute
verbatim copies of this license document, but changing it is not allowed."""
_CC_OPENING = """By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of
this Creative Commons {Attribution}%s 4.0 International Public License ("Public License")."""


def _gnu(name: str, version: str, day: str, year: str) -> list[str]:
    header = _GNU_HEADER % (name, version, name)
    return [header, header.split("\n")[0] + " " + header.split("\n")[1], _GNU_OPENING % (name, version, day, year)]


_TEXTS = {
    "AGPL-3.0": _gnu("GNU {Affero} General Public License", "3", "19 November 2007", "2007"),
    "Apache-2.0": [
        """Licensed under the {Apache} License, Version 2.0 (the "License"); you may not use this file except in compliance with the
        License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or
        agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
        OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under
        the License.""",
        "{Apache} License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"],
    "BSD-2-Clause": [f"{_BSD_GRANT} {_BSD_AS_IS}"],
    "BSD-3-Clause": [f"{_BSD_GRANT} {_BSD_NAMES} {_BSD_AS_IS}"],
    "CC-BY-4.0": [_CC_OPENING % ""],
    "CC-BY-NC-4.0": [_CC_OPENING % "-{NonCommercial}"],
    "CC-BY-SA-4.0": [_CC_OPENING % "-{ShareAlike}"],
    "GPL-2.0": _gnu("{GNU} General Public License", "2", "June 1991", "1989, 1991"),
    "GPL-3.0": _gnu("{GNU} General Public License", "3", "29 June 2007", "2007"),
    "ISC": ["""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
        provided that the above copyright notice and this permission notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
        WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
        CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
        NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""],
    "LGPL-2.1": _gnu("GNU {Lesser} General Public License", "2.1", "February 1999", "1991, 1999"),
    "LGPL-3.0": _gnu("GNU {Lesser} General Public License", "3", "29 June 2007", "2007"),
    "MIT": ["""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
        files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify,
        merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished
        to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
        """ + _AS_IS],
    "MPL-2.0": ["""This Source Code Form is subject to the terms of the {Mozilla} Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
                "{Mozilla} Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal entity that "
                "creates, contributes to the creation of, or owns Covered Software."],
}

# Short notices that don't follow the usual phrases.
_OTHER = {
    "CC-BY-4.0": ["Licensed under CC BY 4.0",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version {2}"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version {3}"],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version {3}"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the {Mozilla} Public License, v. 2.0"],
}

NOTICES = {name: _OTHER.get(name, []) + [p % n for n in _NAMES.get(name, []) for p in _PHRASES] + _TEXTS.get(name, [])
           for name in sorted({*_NAMES, *_OTHER, *_TEXTS})}

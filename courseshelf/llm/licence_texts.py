"""Built-in licence texts and notices, keyed by SPDX identifier."""

_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# Standard texts of short licences, as (optional title, body) pairs.
FULL_TEXTS = {
    "0BSD": (
        "BSD Zero Clause License",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted."""
        + _ISC_DISCLAIMER,
    ),
    "BSD-2-Clause": (
        "BSD 2-Clause License",
        _BSD_CONDITIONS + _BSD_DISCLAIMER,
    ),
    "BSD-3-Clause": (
        "BSD 3-Clause License",
        _BSD_CONDITIONS
        + """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""
        + _BSD_DISCLAIMER,
    ),
    "ISC": (
        "ISC License",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
        + _ISC_DISCLAIMER,
    ),
    "MIT": (
        "MIT License",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
}

# Long licences are matched by the ``canonical_sha256`` of their texts in Debian's /usr/share/common-licenses. The
# second digest omits the appendix after "END OF TERMS AND CONDITIONS", and the third also omits that line.
FULL_DIGESTS = {
    "Apache-2.0": (
        "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2",
        "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa",
        "4a5c997f699d48a9d5d896407c9483ff173d598244ff0c434b9d500b0a6e23c1",
    ),
    "Artistic-1.0-Perl": (
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    ),
    "CC0-1.0": ("c61063825d06577bee1bbffaf864a7cb3636db3bb42b09c37fcbea6ed0da3572",),
    "GFDL-1.2-only": (
        "9b397e9113f0abd5366afd5425d3a2bd37395d0cb87763e970c899927e780552",
    ),
    "GFDL-1.3-only": (
        "db7da6d545ee8eb702ff43c7f37197f09bdd69ba2d8c51c5b89b169414fa91ff",
    ),
    "GPL-1.0-only": (
        "16e91b3c19b3e9e825d57834c75d5ebcbf7cf0fa05dc2697ef1e904212c0c644",
        "a55397f8727ae7acc389584246534d95bed1ac7c8d39baeafa4eccdb4c20637b",
        "04f488441b2c0a35f6545e2574f88e423ab9275e759fbfebe002fa4f0a55cf49",
    ),
    "GPL-2.0-only": (
        "7583c68eb560fa9587035565eac8cd71aa855411f4756dc012b9b0c791b5ec68",
        "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017",
        "fb96b86006f6d79efd8f38a911265e2de1ea25b1493cb02fdd9439f51f3c58ce",
    ),
    "GPL-3.0-only": (
        "4cbf3512a0b691bd4fb622d518113cf4fd518b613f2ed6d313325ce7b9bffba1",
        "7fcd902aa0da0d6989674f01ac9882fb3e8c4fe407ed1a8282b525465b261903",
        "f180150656555c7298c0b4d6353e372231e2ef93255a9ee8c45bc0b42e64d93a",
    ),
    "LGPL-2.0-only": (
        "5428ef1d5d85c5a8ef03377ec089a724ab103ab5d423ae73c67300ef6a93e6af",
        "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674",
        "feb3c60773e0226adb30cc608bf465e4ac145a5a100bccf45efde6aedd90ea48",
    ),
    "LGPL-2.1-only": (
        "d38a79c70db69398e128c1a15500d58eff24b661688f94307f29c8b6d614d59c",
        "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9",
        "0ec5ba3eab68c067edf446da812751954f31ff047b880d2916dc422818f47123",
    ),
    "LGPL-3.0-only": (
        "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",
    ),
    "MPL-1.1": ("cd0828ca197df301a180b07166d24f5f1589f29b3cdcbb064547da36b3897141",),
    "MPL-2.0": ("e9af5613d12178ca32b91b2ade7529235ddbb410b0f44d3d1f6d47044bf9c363",),
}

# A notice is one of these prefixes followed by one of a licence's common names.
NOTICE_PREFIXES = (
    "Distributed under",
    "Licensed under",
    "Released under",
    "This work is licensed under",
)
LICENCE_NAMES = {
    "AGPL-3.0-only": ("the GNU Affero General Public License, version 3",),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0",),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0",),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0",),
    "GPL-2.0-only": ("the GNU General Public License, version 2", "the GPLv2"),
    "GPL-3.0-only": ("the GNU General Public License, version 3", "the GPLv3"),
    "ISC": ("the ISC License",),
    "LGPL-3.0-only": ("the GNU Lesser General Public License, version 3",),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
}
# Standard licence headers used in source files.
LICENCE_HEADERS = {
    "Apache-2.0": (
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at""",
        """Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the
NOTICE file distributed with this work for additional information regarding copyright ownership. The ASF licenses this
file to You under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at""",
    ),
    "MPL-2.0": (
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
}
# The GNU licences share one header, parameterized by work type, licence name and minimum version.
GNU_HEADER_TEMPLATE = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name}
Public License as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version."""
GNU_LICENCES = {
    "AGPL-3.0-or-later": ("Affero General", "3"),
    "GPL-2.0-or-later": ("General", "2"),
    "GPL-3.0-or-later": ("General", "3"),
    "LGPL-2.1-or-later": ("Lesser General", "2.1"),
    "LGPL-3.0-or-later": ("Lesser General", "3"),
}
RESERVED = "LicenseRef-All-Rights-Reserved"
RESERVED_NOTICE = "All rights reserved."


def get_known_texts() -> list[tuple[str, str]]:
    """Return ``(licence, text)`` pairs for all built-in licence texts, notices and headers."""
    texts = [(RESERVED, RESERVED_NOTICE)]
    for licence, (title, body) in FULL_TEXTS.items():
        headings = "", title, f"The {title}", f"The {title} ({licence})"
        texts += [(licence, f"{heading}\n{body}") for heading in headings]
    for licence, names in LICENCE_NAMES.items():
        texts += [
            (licence, f"{prefix} {name}")
            for prefix in NOTICE_PREFIXES
            for name in names
        ]
    for licence, headers in LICENCE_HEADERS.items():
        texts += [(licence, header) for header in headers]
    for licence, (name, version) in GNU_LICENCES.items():
        work_types = "program", "library"
        texts += [
            (licence, GNU_HEADER_TEMPLATE.format(work=work, name=name, version=version))
            for work in work_types
        ]
    return texts + [
        (licence, f"SPDX-License-Identifier: {licence}")
        for licence in FULL_TEXTS | LICENCE_NAMES | GNU_LICENCES
    ]


def get_known_digests() -> list[tuple[str, str]]:
    """Return ``(licence, digest)`` pairs for all variants of the long licences."""
    return [
        (licence, digest)
        for licence, digests in FULL_DIGESTS.items()
        for digest in digests
    ]

"""Licence notices as they are commonly written, by SPDX identifier. A licence can have several.

Of notices that cover a passage, the one with most aligned words is reported. Licences with
nearly the same wording therefore each need their own notice here, or one passes for the other.
"""

from __future__ import annotations

MIT_0 = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so"""

MIT = MIT_0 + """, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software."""

BSD_0 = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted"""

ISC = BSD_0 + """, provided that the above copyright notice and this permission notice appear in all copies."""

BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""

BSD_3 = BSD_2 + """ 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""

BSL = """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and
transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is
furnished to do so"""

ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for any
purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions"""

UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means."""

CC0 = """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to
this software to the public domain worldwide."""

# {}: name and version, address
APACHE = """Licensed under the {} (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at {}"""

MPL_1 = """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/"""

MPL_2 = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

CDDL = """The contents of this file are subject to the terms of the Common Development and Distribution License (the "License").
You may not use this file except in compliance with the License."""

EPL_1 = """This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0
which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"""

EPL_2 = """This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0
which is available at https://www.eclipse.org/legal/epl-2.0/"""

# {}: program or library, name, version
GPL = """This {} is free software: you can redistribute it and/or modify it under the terms of the {} as published by the Free
Software Foundation, either version {} of the License, or (at your option) any later version."""

GNU = [("GPL", "GNU General Public License", ("2.0", "3.0")), ("LGPL", "GNU Library General Public License", ("2.0",)),
       ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")), ("AGPL", "GNU Affero General Public License", ("3.0",))]

CC_TERMS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
            "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

# Names by which a text puts itself under a licence. Words like "version" may stand in between.
NAMES = [
    ("MIT", "under the MIT License"), ("Apache-2.0", "under the Apache License, Version 2.0"), ("Apache-2.0", "Apache License 2.0"),
    ("MPL-1.1", "Mozilla Public License 1.1"), ("MPL-2.0", "Mozilla Public License 2.0"),
    ("BSD-3-Clause", "under the BSD 3-Clause License"), ("BSD-2-Clause", "under the BSD 2-Clause License"), ("ISC", "under the ISC License"),
    ("EPL-1.0", "Eclipse Public License 1.0"), ("EPL-1.0", "Eclipse Public License v1.0"), ("EPL-2.0", "Eclipse Public License 2.0"),
    ("EPL-2.0", "Eclipse Public License v2.0"), ("BSL-1.0", "Boost Software License 1.0"), ("Zlib", "under the zlib License"), ("Unlicense", "Unlicense"),
    ("CC0-1.0", "CC0 1.0"), ("Artistic-2.0", "Artistic License 2.0"), ("OFL-1.1", "SIL Open Font License 1.1"), ("LicenseRef-Proprietary", "All rights reserved"),
]


def notices() -> list[tuple[str, str]]:
    """(SPDX identifier, notice) pairs."""
    found = [("MIT", MIT), ("MIT-0", MIT_0), ("ISC", ISC), ("0BSD", BSD_0), ("BSD-2-Clause", BSD_2), ("BSD-3-Clause", BSD_3), ("BSL-1.0", BSL), ("Zlib", ZLIB),
             ("Unlicense", UNLICENSE), ("CC0-1.0", CC0), ("MPL-1.1", MPL_1), ("MPL-2.0", MPL_2), ("CDDL-1.0", CDDL), ("EPL-1.0", EPL_1), ("EPL-2.0", EPL_2),
             ("Apache-2.0", APACHE.format("Apache License, Version 2.0", "http://www.apache.org/licenses/LICENSE-2.0")),
             ("ECL-2.0", APACHE.format("Educational Community License, Version 2.0", "http://opensource.org/licenses/ECL-2.0")), *NAMES]
    for short, name, versions in GNU:
        for version in versions:
            spoken = version.removesuffix(".0")
            found += [(f"{short}-{version}", GPL.format(kind, name, spoken)) for kind in ("program", "library")]
            found += [(f"{short}-{version}", f"{name}{form}{v}") for form in (", version ", " v") for v in {spoken, version}]
    for terms, name in CC_TERMS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            found += [(f"CC-{terms}-{version}", f"CC {terms} {version}"), (f"CC-{terms}-{version}", f"CC-{terms}-{version}"), (f"CC-{terms}-{version}", f"Creative Commons {name} {version}")]
    identifiers = {name: name for name, _ in found if not name.startswith("LicenseRef")}
    identifiers |= {f"{name}-{which}": name for name in identifiers if "GPL" in name for which in ("only", "or-later")}
    return found + [(name, f"SPDX-License-Identifier: {written}") for written, name in identifiers.items()]

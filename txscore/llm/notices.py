"""The wording of licence notices, by SPDX identifier."""

from __future__ import annotations

from functools import cache
from importlib.resources import files
from typing import NamedTuple


class Notice(NamedTuple):
    """One wording. ``marks`` are the phrases that tell a long text from its
    neighbours; a short notice has none, as all of its names and numbers do.
    A ``bare`` name says nothing by itself: it counts where a text names its licence."""

    license: str
    text: str
    marks: tuple[str, ...] = ()
    bare: bool = False


# What licences are called after "licensed under the".
NAMES = {
    "Apache-1.1": ["Apache License, Version 1.1", "Apache Software License, Version 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache Software License, Version 2.0", "Apache 2.0", "Apache 2.0 License"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License", "BSD-3-Clause"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal License", "Creative Commons Zero v1.0 Universal License", "Creative Commons CC0 1.0 Universal License"],
    "EPL-1.0": ["Eclipse Public License, Version 1.0", "EPL 1.0"],
    "EPL-2.0": ["Eclipse Public License, Version 2.0", "EPL 2.0"],
    "ISC": ["ISC License", "ISC"],
    "MIT": ["MIT License", "MIT", "Expat License", "MIT/Expat License"],
    "MIT-0": ["MIT No Attribution License", "MIT-0 License", "MIT-0"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "MPL 2.0"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
}
GNU = [
    ("GPL", "General Public License", ["1", "2", "3"]),
    ("LGPL", "Library General Public License", ["2"]),
    ("LGPL", "Lesser General Public License", ["2.1", "3"]),
    ("AGPL", "Affero General Public License", ["3"]),
]
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
SENTENCES = [
    Notice(
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. "
        "See the License for the specific language governing permissions and limitations under the License.",
    ),
    Notice("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    Notice("EPL-1.0", "Eclipse Public License v 1.0 The accompanying program is provided under the terms of this Eclipse Public License"),
    Notice("EPL-2.0", "Eclipse Public License v 2.0 The accompanying program is provided under the terms of this Eclipse Public License"),
    Notice(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), "
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
        ("sublicense", "subject to the following conditions"),
    ),
    Notice("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Notice("Unlicense", "This is free and unencumbered software released into the public domain", ("unencumbered",)),
]
# The phrases that tell the full texts in the folder license_texts from each other.
MARKS = {
    "0BSD": ["with or without fee is hereby granted"],
    "AGPL-3.0": ["GNU Affero General Public License Version 3, 19 November 2007"],
    "Apache-2.0": ["Apache License Version 2.0, January 2004"],
    "BSD-2-Clause": ["Redistributions of source code must retain", "Redistributions in binary form must reproduce"],
    "BSD-3-Clause": ["Redistributions of source code must retain", "Redistributions in binary form must reproduce", "endorse or promote products"],
    "BSD-4-Clause": ["Redistributions of source code must retain", "Redistributions in binary form must reproduce", "All advertising materials mentioning features", "endorse or promote products"],
    "BSL-1.0": ["any person or organization", "machine-executable object code"],
    "CC0-1.0": ["Creative Commons Legal Code CC0 1.0 Universal"],
    "GPL-2.0": ["GNU General Public License Version 2, June 1991"],
    "GPL-3.0": ["GNU General Public License Version 3, 29 June 2007"],
    "ISC": ["with or without fee is hereby granted", "this permission notice appear in all copies"],
    "LGPL-2.0": ["GNU Library General Public License Version 2, June 1991"],
    "LGPL-2.1": ["GNU Lesser General Public License Version 2.1, February 1999"],
    "LGPL-3.0": ["GNU Lesser General Public License Version 3, 29 June 2007"],
    "MIT": ["sublicense", "subject to the following conditions", "this permission notice shall be included"],
    "MIT-0": ["sublicense"],
    "MPL-1.1": ["Mozilla Public License Version 1.1"],
    "MPL-2.0": ["Mozilla Public License Version 2.0"],
    "Unlicense": ["unencumbered", "relinquishment"],
    "X11": ["sublicense", "subject to the following conditions", "this permission notice shall be included", "Except as contained in this notice"],
    "Zlib": ["origin of this software must not be misrepresented"],
}


def full_text(spdx: str) -> str:
    if spdx == "AGPL-3.0":
        # The GPL's text but for the title, the preamble and section 13.
        return full_text("GPL-3.0").replace("GNU GENERAL", "GNU AFFERO GENERAL", 1).replace("29 June", "19 November", 1)
    return files("txscore.llm").joinpath("license_texts", f"{spdx}.txt").read_text("utf-8")


def gnu_notices() -> list[Notice]:
    found = []
    for short, full, versions in GNU:
        for version in versions:
            spdx = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            names = [f"GNU {full}, version {version}", f"GNU {full} ({short}), version {version}", f"GNU {short} version {version}", f"{short} version {version}", f"{short}v{version}", f"GNU {short}v{version}"]
            for name in names:
                found += [Notice(spdx, f"Licensed under {the}{name}") for the in ("the ", "")]
                found += [Notice(f"{spdx}-only", f"Licensed under the {name} only"), Notice(f"{spdx}-or-later", f"Licensed under the {name}+")]
                found += [Notice(f"{spdx}-or-later", f"Licensed under the {name} {later}") for later in ("or later", "or (at your option) any later version", "of the License, or (at your option) any later version")]
            for name in (*names, f"{short} {version}"):
                found += [Notice(spdx, name, bare=True), Notice(f"{spdx}-only", f"{name} only", bare=True)]
                found += [Notice(f"{spdx}-or-later", f"{name}{later}", bare=True) for later in ("+", " or later", " or any later version")]
            for program in ("This program", "This library"):
                terms = f"{program} is free software: you can redistribute it and/or modify it under the terms of the GNU {full} as published by the Free Software Foundation, "
                found.append(Notice(f"{spdx}-only", f"{terms} version {version} of the License"))
                found.append(Notice(f"{spdx}-or-later", f"{terms} either version {version} of the License, or (at your option) any later version"))
    return found


def creative_commons_notices() -> list[Notice]:
    found = []
    for code, full in CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            area = "International " if version == "4.0" else "Unported " if version == "3.0" else ""
            texts = [f"Licensed under CC {code} {version}", f"Licensed under a Creative Commons {full} {version} {area}License", f"Creative Commons {full} {version} {area}License", f"This work is licensed under a Creative Commons {full} {version} {area}License", f"creativecommons.org/licenses/{code}/{version}"]
            found += [Notice(f"CC-{code}-{version}", text) for text in texts]
            found.append(Notice(f"CC-{code}-{version}", f"CC {code} {version}", bare=True))
    return found


@cache
def known_notices() -> tuple[Notice, ...]:
    """All notices that a scan looks for."""
    named = [Notice(spdx, f"Licensed under {the}{name}") for spdx, names in NAMES.items() for name in names for the in ("the ", "")]
    named += [Notice(spdx, name, bare=True) for spdx, names in NAMES.items() for name in names]
    texts = [Notice(spdx, full_text(spdx), tuple(marks)) for spdx, marks in MARKS.items()]
    return (*named, *gnu_notices(), *creative_commons_notices(), *SENTENCES, *texts)

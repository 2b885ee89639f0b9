"""Templates for common licenses: full texts, standard notices and one-line references."""

import re
from importlib.resources import files
from typing import NamedTuple


class Template(NamedTuple):
    """Text that declares a license, identified by its SPDX ID if it has one.

    In a one-line reference, ``name`` is the part of ``text`` that names the license and version.
    """

    license: str
    text: str
    name: str = ""


_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""
_BSD_NO_ENDORSEMENT = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""
_BSD_DISCLAIMER = """
    This software is provided by the copyright holders and contributors "as is" and any express or
    implied warranties, including, but not limited to, the implied warranties of merchantability and
    fitness for a particular purpose are disclaimed. In no event shall the copyright holder or
    contributors be liable for any direct, indirect, incidental, special, exemplary, or
    consequential damages (including, but not limited to, procurement of substitute goods or
    services; loss of use, data, or profits; or business interruption) however caused and on any
    theory of liability, whether in contract, strict liability, or tort (including negligence or
    otherwise) arising in any way out of the use of this software, even if advised of the
    possibility of such damage.
"""
_GNU_NOTICE = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    {name} as published by the Free Software Foundation, either version {version} of the License, or
    (at your option) any later version.
    This program is distributed in the hope that it will be useful, but without any warranty;
    without even the implied warranty of merchantability or fitness for a particular purpose. See
    the {name} for more details.
"""

# The published text of short licenses, and the notices that long ones ask authors to attach.
_LICENSE_TEXTS = {
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the
        License is distributed on an "as is" basis, without warranties or conditions of any kind,
        either express or implied. See the License for the specific language governing permissions
        and limitations under the License.
    """,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.
        The software is provided "as is" and the author disclaims all warranties with regard to this
        software including all implied warranties of merchantability and fitness. In no event shall
        the author be liable for any special, direct, indirect, or consequential damages or any
        damages whatsoever resulting from loss of use, data or profits, whether in an action of
        contract, negligence or other tortious action, arising out of or in connection with the use
        or performance of this software.
    """,
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.
        The Software is provided "as is", without warranty of any kind, express or implied,
        including but not limited to the warranties of merchantability, fitness for a particular
        purpose and noninfringement. In no event shall the authors or copyright holders be liable
        for any claim, damages or other liability, whether in an action of contract, tort or
        otherwise, arising from, out of or in connection with the Software or the use or other
        dealings in the Software.
    """,
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.
    """,
    "Unlicense": """
        This is free and unencumbered software released into the public domain.
        Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software,
        either in source code form or as a compiled binary, for any purpose, commercial or
        non-commercial, and by any means.
        In jurisdictions that recognize copyright laws, the author or authors of this software
        dedicate any and all copyright interest in the software to the public domain. We make this
        dedication for the benefit of the public at large and to the detriment of our heirs and
        successors. We intend this dedication to be an overt act of relinquishment in perpetuity of
        all present and future rights to this software under copyright law.
        The software is provided "as is", without warranty of any kind, express or implied,
        including but not limited to the warranties of merchantability, fitness for a particular
        purpose and noninfringement. In no event shall the authors be liable for any claim, damages
        or other liability, whether in an action of contract, tort or otherwise, arising from, out
        of or in connection with the software or the use or other dealings in the software.
        For more information, please refer to <https://unlicense.org>
    """,
    "All-Rights-Reserved": "All rights reserved.",
}

# The GNU licenses with their versions, and the Creative Commons licenses.
_GNU_LICENSES = {
    "GPL": ("GNU General Public License", ("2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
    "AGPL": ("GNU Affero General Public License", ("3",)),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# Names of the remaining licenses, and the verbs used to build one-line references.
_LICENSE_NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC0-1.0": ["CC0 1.0"],
    "ISC": ["the ISC License"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License 2.0"],
    "Unlicense": ["the Unlicense"],
}
_LICENSING_VERBS = ("available", "distributed", "licensed", "released")


def build_standard_templates() -> list[Template]:
    """Build the default templates: notices, full texts, SPDX tags and one-line references."""
    license_texts = dict(_LICENSE_TEXTS)
    license_names = dict(_LICENSE_NAMES)
    for family, (name, versions) in _GNU_LICENSES.items():
        for version in versions:
            spdx_id = f"{family}-{float(version)}"
            license_texts[spdx_id] = _GNU_NOTICE.format(name=name, version=version)
            license_names[spdx_id] = [
                f"the {name}, version {version}",
                f"the {name} v{version}",
            ]
    for code, name in _CREATIVE_COMMONS.items():
        for version in ("3.0", "4.0"):
            full_names = [
                f"{article} Creative Commons {name} {version}"
                for article in ("a", "the")
            ]
            license_names[f"CC-{code}-{version}"] = [
                f"CC {code} {version}",
                *full_names,
            ]

    templates = [Template(*entry) for entry in license_texts.items()]
    # The opening of the Unlicense also serves as its notice.
    templates.append(
        Template(
            "Unlicense", license_texts["Unlicense"].partition("In jurisdictions")[0]
        )
    )
    templates += [Template(*entry) for entry in sorted(_load_full_texts().items())]
    for spdx_id, aliases in license_names.items():
        tag = f"SPDX-License-Identifier: {spdx_id}"
        templates.append(Template(spdx_id, tag, tag))
        for alias in aliases:
            name = alias.removeprefix("the ").removeprefix("a ")
            templates += [
                Template(spdx_id, f"{verb} under {alias}", name)
                for verb in _LICENSING_VERBS
            ]
    return templates


def _load_full_texts() -> dict[str, str]:
    """Load the full texts of the long licenses, keyed by SPDX ID."""
    texts = {
        file.name.removesuffix(".txt"): file.read_text("utf-8")
        for file in (files("pairgauge.llm") / "license_files").iterdir()
        if file.name.endswith(".txt")
    }
    # Apart from its preamble and section 13, the AGPL differs from the GPL only in name and would
    # be reported as the GPL. Approximate its text by swapping the two names in the GPL.
    agpl_text = re.sub(
        r"GNU\s+(Affero\s+)?General",
        lambda match: "GNU General" if match[1] else "GNU Affero General",
        texts["GPL-3.0"],
    )
    return {"AGPL-3.0": agpl_text, **texts}

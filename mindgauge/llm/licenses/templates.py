"""Text templates for common licenses, labeled with their SPDX identifiers."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """License text to search for, with its match criteria.

    A match must cover at least `min_coverage` of the words and include every word in `required`.
    The required words distinguish similar texts, such as two versions of the same license.
    """

    license: str
    text: str
    required: str = ""
    min_coverage: float = 0.6


# The grant clauses and standard headers of the licenses, as published.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer. 2.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_3 = f"""{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0"""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
the {name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version."""

# The names and versions of the GNU and Creative Commons licenses.
_GNU_FAMILIES = {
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
_CREATIVE_COMMONS_VERSIONS = ("2.0", "3.0", "4.0")


def standard_templates() -> list[LicenseTemplate]:
    """Return grant clauses, headers and one-line notices of common software and content licenses."""
    text_templates = [
        LicenseTemplate("MIT", _MIT),
        LicenseTemplate("ISC", _ISC),
        LicenseTemplate("BSD-2-Clause", _BSD_2),
        LicenseTemplate("BSD-3-Clause", _BSD_3, "endorse promote"),
        LicenseTemplate("Apache-2.0", _APACHE, "Apache"),
        LicenseTemplate("MPL-2.0", _MPL, "Mozilla", min_coverage=0.4),
        LicenseTemplate("Unlicense", _UNLICENSE),
        LicenseTemplate(
            "LicenseRef-All-Rights-Reserved", "All rights reserved", min_coverage=1
        ),
    ]
    names = [
        ("MIT", "the MIT License"),
        ("ISC", "the ISC License"),
        ("BSD-2-Clause", "the BSD 2-Clause License"),
        ("BSD-3-Clause", "the BSD 3-Clause License"),
        ("Apache-2.0", "the Apache License, Version 2.0"),
        ("Apache-2.0", "the Apache License 2.0"),
        ("MPL-2.0", "the Mozilla Public License 2.0"),
        ("CC0-1.0", "CC0 1.0"),
    ]
    for family, (name, versions) in _GNU_FAMILIES.items():
        for version in versions:
            spdx, header = f"{family}-{float(version)}", _GNU.format(
                name=name, version=version
            )
            text_templates.append(LicenseTemplate(spdx, header, f"{name} {version}"))
            names.append((spdx, f"the {name}, version {version}"))
    for terms, full_name in _CREATIVE_COMMONS.items():
        for version in _CREATIVE_COMMONS_VERSIONS:
            names.append((f"CC-{terms}-{version}", f"CC {terms} {version}"))
            names.append(
                (f"CC-{terms}-{version}", f"a Creative Commons {full_name} {version}")
            )
    notices = [
        LicenseTemplate(
            spdx, f"{verb} under {name}", name.removeprefix("the ").removeprefix("a ")
        )
        for spdx, name in names
        for verb in ("licensed", "released")
    ]
    spdx_tags = [
        LicenseTemplate(spdx, f"SPDX-License-Identifier: {spdx}", min_coverage=1)
        for spdx in dict.fromkeys(
            template.license for template in text_templates + notices
        )
    ]
    return text_templates + notices + spdx_tags

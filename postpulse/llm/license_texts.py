"""Reference license texts and notices used as templates for license detection."""

from typing import NamedTuple

# License categories, ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "proprietary",
)
PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, NO_DERIVATIVES, NON_COMMERCIAL, PROPRIETARY = (
    CATEGORIES
)


class Template(NamedTuple):
    """One wording of a license. A match must contain all `key_words`, which distinguish it from similar licenses."""

    license: str
    category: str
    key_words: str
    text: str


# Published license texts, without their copyright lines.
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS."""

BSD_2_CLAUSE = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

BSD_3_CLAUSE = f"""{BSD_2_CLAUSE} Neither the name of the copyright holder nor the names of its contributors may be used
to endorse or promote products derived from this software without specific prior written permission."""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at"""

GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} Public License as published by the Free Software Foundation, either version {version} of the License, or (at your
option) any later version."""

UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

# The GNU licenses: identifier, name and version.
_GNU = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)

# The Creative Commons licenses: code, name and category.
_CREATIVE_COMMONS = (
    ("BY", "Attribution", PERMISSIVE),
    ("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    ("BY-ND", "Attribution-NoDerivatives", NO_DERIVATIVES),
    ("BY-NC", "Attribution-NonCommercial", NON_COMMERCIAL),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", NON_COMMERCIAL),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", NON_COMMERCIAL),
)


def _build_gnu_templates(identifier: str, name: str, version: str) -> list[Template]:
    notice = f"licensed under the GNU {name} Public License, version {version}"
    texts = notice, GNU_HEADER.format(name=name, version=version)
    return [
        Template(identifier, COPYLEFT, f"GNU {name} {version}", text) for text in texts
    ]


def _build_creative_commons_templates(
    code: str, name: str, category: str, version: str
) -> list[Template]:
    identifier = f"CC-{code}-{version}"
    long_notice = f"licensed under a Creative Commons {name} {version} License"
    return [
        Template(
            identifier,
            category,
            f"{version} CC {code}",
            f"Licensed under CC {code} {version}",
        ),
        Template(identifier, category, f"{version} Commons {name}", long_notice),
    ]


TEMPLATES = (
    Template("MIT", PERMISSIVE, "License MIT", "Released under the MIT License"),
    Template("MIT", PERMISSIVE, "permission granted sublicense", MIT),
    Template("ISC", PERMISSIVE, "permission fee", ISC),
    Template("BSD-2-Clause", PERMISSIVE, "redistribution binary", BSD_2_CLAUSE),
    Template("BSD-3-Clause", PERMISSIVE, "redistribution endorse", BSD_3_CLAUSE),
    Template(
        "Apache-2.0",
        PERMISSIVE,
        "Apache 2.0",
        "Licensed under the Apache License, Version 2.0",
    ),
    Template("Apache-2.0", PERMISSIVE, "Apache 2.0", APACHE_HEADER),
    Template("MPL-2.0", COPYLEFT, "Mozilla 2.0", MPL_HEADER),
    *(template for row in _GNU for template in _build_gnu_templates(*row)),
    *(
        template
        for row in _CREATIVE_COMMONS
        for version in ("3.0", "4.0")
        for template in _build_creative_commons_templates(*row, version)
    ),
    Template(
        "CC0-1.0", PUBLIC_DOMAIN, "CC0", "CC0 1.0 Universal Public Domain Dedication"
    ),
    Template("Unlicense", PUBLIC_DOMAIN, "unencumbered", UNLICENSE),
    Template(
        "All-Rights-Reserved", PROPRIETARY, "reserved rights all", "All rights reserved"
    ),
)

"""Notice templates for common licences, labelled with their SPDX identifiers."""

from collections.abc import Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A notice template. ``marks`` are required keywords that distinguish it from similar ones."""

    license: str
    terms: str
    marks: str
    wording: str


# Ordered from least to most restrictive.
TERMS = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")

# SPDX identifier, terms, required keywords, and the name used in notices.
_LICENSE_NAMES = (
    ("MIT", "permissive", "MIT", "the MIT License"),
    ("ISC", "permissive", "ISC", "the ISC License"),
    ("Apache-2.0", "permissive", "Apache 2", "the Apache License, Version 2.0"),
    ("BSD-2-Clause", "permissive", "BSD 2", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "permissive", "BSD 3", "the BSD 3-Clause License"),
    ("BSL-1.0", "permissive", "Boost 1", "the Boost Software License, Version 1.0"),
    ("MPL-2.0", "copyleft", "Mozilla 2", "the Mozilla Public License, Version 2.0"),
    ("EPL-2.0", "copyleft", "Eclipse 2", "the Eclipse Public License, Version 2.0"),
    ("GPL-2.0", "copyleft", "2", "the GNU General Public License, version 2"),
    ("GPL-3.0", "copyleft", "3", "the GNU General Public License, version 3"),
    (
        "LGPL-2.1",
        "copyleft",
        "Lesser 2",
        "the GNU Lesser General Public License, version 2.1",
    ),
    (
        "LGPL-3.0",
        "copyleft",
        "Lesser 3",
        "the GNU Lesser General Public License, version 3",
    ),
    (
        "AGPL-3.0",
        "copyleft",
        "Affero 3",
        "the GNU Affero General Public License, version 3",
    ),
    (
        "GFDL-1.3",
        "copyleft",
        "Documentation 3",
        "the GNU Free Documentation License, version 1.3",
    ),
    ("CC0-1.0", "public_domain", "CC0", "CC0 1.0"),
    ("Unlicense", "public_domain", "Unlicense", "the Unlicense"),
)

# Creative Commons licence conditions, and the terms that each combination maps to.
_CC_CONDITIONS = dict(
    BY="Attribution", NC="NonCommercial", ND="NoDerivatives", SA="ShareAlike"
)
_CC_TERMS = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "restricted",
    "BY-NC": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}

# Grant clauses of licences that are usually quoted in full.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer. 2.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License."""
_MOZILLA = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_UNLICENSE = "This is free and unencumbered software released into the public domain."
_GNU = """is free software: you can redistribute it and/or modify it under the terms of {} as
published by the Free Software Foundation, either {} of the License"""


def _generate_license_names() -> Iterator[tuple[str, str, str, str]]:
    yield from _LICENSE_NAMES
    for code, terms in _CC_TERMS.items():
        full_name = "-".join(_CC_CONDITIONS[part] for part in code.split("-"))
        for version in ("3.0", "4.0"):
            spdx_id = f"CC-{code}-{version}"
            major = version[0]
            yield spdx_id, terms, f"CC {code} {major}", f"CC {code} {version}"
            yield spdx_id, terms, f"{full_name} {major}", f"Creative Commons {full_name} {version}"


def _generate_templates() -> Iterator[Template]:
    for spdx_id, terms, keywords, name in _generate_license_names():
        for verb in ("Licensed", "Released", "Distributed"):
            yield Template(spdx_id, terms, keywords, f"{verb} under {name}")
        if "General Public" in name:
            yield Template(spdx_id, terms, keywords, _GNU.format(*name.split(", ")))
    yield Template("MIT", "permissive", "", _MIT)
    yield Template("ISC", "permissive", "", _ISC)
    yield Template("BSD-2-Clause", "permissive", "", _BSD)
    yield Template("BSD-3-Clause", "permissive", "endorse", f"{_BSD} {_NO_ENDORSEMENT}")
    yield Template("Apache-2.0", "permissive", "Apache 2", _APACHE)
    yield Template("MPL-2.0", "copyleft", "Mozilla 2", _MOZILLA)
    yield Template("Unlicense", "public_domain", "", _UNLICENSE)
    rights_reserved_id = "LicenseRef-All-Rights-Reserved"
    yield Template(rights_reserved_id, "proprietary", "", "All rights reserved")


TEMPLATES = tuple(_generate_templates())

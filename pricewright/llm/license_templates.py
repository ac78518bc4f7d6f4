"""Text templates for detecting common licenses, taken from their standard notices and opening clauses."""

from __future__ import annotations

from typing import NamedTuple


class License(NamedTuple):
    """A license's SPDX identifier and the text templates used to detect it.

    ``family`` groups licenses with similar wording. ``terms`` is the broad category, such as permissive or copyleft.
    """

    name: str
    family: str
    terms: str
    templates: tuple[str, ...]


def _build_gnu_license(name: str, title: str, version: str) -> License:
    templates = (
        f"GNU {title} Public License, version {version}",
        f"GNU {title} Public License v{version}",
        f"GNU {title} Public License as published by the Free Software Foundation, either version {version}",
        f"SPDX-License-Identifier: {name}",
    )
    return License(name, "GNU", "copyleft", templates)


def _build_cc_licenses(code: str, title: str, terms: str) -> list[License]:
    return [
        License(
            f"CC-{code}-{version}",
            "Creative Commons",
            terms,
            (
                f"CC {code} {version}",
                f"Creative Commons {title} {version}",
                f"creativecommons.org/licenses/{code}/{version}",
            ),
        )
        for version in ("3.0", "4.0")
    ]


LICENSES = (
    License("All-Rights-Reserved", "None", "proprietary", ("All rights reserved",)),
    License(
        "MIT",
        "MIT",
        "permissive",
        (
            "under the MIT License",
            "under the terms of the MIT License",
            "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction',
        ),
    ),
    License(
        "Apache-2.0",
        "Apache",
        "permissive",
        (
            "Apache License, Version 2.0",
            "under the Apache License 2.0",
            "apache.org/licenses/LICENSE-2.0",
            "SPDX-License-Identifier: Apache-2.0",
        ),
    ),
    License(
        "BSD-2-Clause",
        "BSD",
        "permissive",
        (
            "BSD 2-Clause License",
            "SPDX-License-Identifier: BSD-2-Clause",
            "other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY",
        ),
    ),
    License(
        "BSD-3-Clause",
        "BSD",
        "permissive",
        (
            "BSD 3-Clause License",
            "SPDX-License-Identifier: BSD-3-Clause",
            "nor the names of its contributors may be used to endorse or promote products derived from this "
            "software without specific prior written permission",
        ),
    ),
    License(
        "ISC",
        "ISC",
        "permissive",
        (
            "under the ISC License",
            "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted",
        ),
    ),
    License(
        "MPL-2.0",
        "Mozilla",
        "copyleft",
        (
            "Mozilla Public License, v. 2.0",
            "Mozilla Public License Version 2.0",
            "SPDX-License-Identifier: MPL-2.0",
        ),
    ),
    _build_gnu_license("GPL-2.0", "General", "2"),
    _build_gnu_license("GPL-3.0", "General", "3"),
    _build_gnu_license("LGPL-2.1", "Lesser General", "2.1"),
    _build_gnu_license("LGPL-3.0", "Lesser General", "3"),
    _build_gnu_license("AGPL-3.0", "Affero General", "3"),
    *_build_cc_licenses("BY", "Attribution", "permissive"),
    *_build_cc_licenses("BY-SA", "Attribution-ShareAlike", "copyleft"),
    *_build_cc_licenses("BY-ND", "Attribution-NoDerivatives", "no-derivatives"),
    *_build_cc_licenses("BY-NC", "Attribution-NonCommercial", "non-commercial"),
    *_build_cc_licenses(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non-commercial"
    ),
    *_build_cc_licenses(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non-commercial"
    ),
    License(
        "CC0-1.0",
        "CC0",
        "public-domain",
        ("CC0 1.0 Universal", "creativecommons.org/publicdomain/zero/1.0"),
    ),
    License(
        "Unlicense",
        "Unlicense",
        "public-domain",
        ("This is free and unencumbered software released into the public domain",),
    ),
)

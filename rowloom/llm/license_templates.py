"""Templates for common license notices."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice template. Notices in a `family` are very similar, so only its top matches per text are kept."""

    license: str
    family: str
    text: str


_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Public license names and distinctive excerpts from their standard notices, labelled with their SPDX identifiers.
TEMPLATES = (
    Template("all-rights-reserved", "reserved", "All rights reserved"),
    Template("Apache-2.0", "Apache", "Apache License, Version 2.0"),
    Template("Apache-2.0", "Apache", "www.apache.org/licenses/LICENSE-2.0"),
    Template(
        "BSD-2-Clause",
        "BSD",
        "and/or other materials provided with the distribution. This software is provided by the",
    ),
    Template(
        "BSD-3-Clause",
        "BSD",
        "may be used to endorse or promote products derived from this software without specific prior written "
        "permission",
    ),
    Template(
        "ISC",
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    Template("MIT", "MIT", "under the MIT License"),
    Template(
        "MIT",
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template("MPL-2.0", "MPL", "Mozilla Public License, v. 2.0"),
    Template("MPL-2.0", "MPL", "Mozilla Public License Version 2.0"),
    Template(
        "Unlicense",
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("CC0-1.0", "CC", "CC0 1.0 Universal"),
    *(
        Template(spdx_id, "GNU", notice)
        for spdx_id, (name, version) in _GNU_LICENSES.items()
        for notice in (
            f"{name}, version {version}",
            f"{name} as published by the Free Software Foundation, either version {version} of the License",
        )
    ),
    *(
        Template(f"CC-{code}-4.0", "CC", notice)
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
        for notice in (f"CC {code} 4.0", f"Creative Commons {terms} 4.0")
    ),
)

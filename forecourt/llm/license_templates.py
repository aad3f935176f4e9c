"""Text templates for license detection: short notices and standard headers."""

from typing import NamedTuple


class Template(NamedTuple):
    """A text variant of a license, identified by its SPDX identifier where one exists."""

    license: str
    usage: str
    text: str


# Usage categories, ordered from least to most restrictive.
USAGES = ("permissive", "copyleft", "no-derivatives", "non-commercial", "reserved")

_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer."
)

_PERMISSIVE = {
    "MIT": (
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Distributed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "under the Apache License 2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": ("under the BSD License", _BSD_CLAUSES),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
    "CC0-1.0": ("CC0 1.0 Universal", "Licensed under CC0 1.0"),
}

_COPYLEFT = {
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "under the Mozilla Public License, version 2.0",
    ),
}

# Each GNU license's full name and published versions.
_GNU = {
    "GPL": ("GNU General Public License", ("2", "3")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
    "AGPL": ("GNU Affero General Public License", ("3",)),
}

# Each Creative Commons license's full name and usage category.
_CREATIVE_COMMONS = {
    "BY": ("Attribution", "permissive"),
    "BY-SA": ("Attribution-ShareAlike", "copyleft"),
    "BY-ND": ("Attribution-NoDerivatives", "no-derivatives"),
    "BY-NC": ("Attribution-NonCommercial", "non-commercial"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "non-commercial"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "non-commercial"),
}


def standard_templates() -> list[Template]:
    """Return the built-in templates: each license's text variants and its SPDX source file tag.

    Notices without a known version map to an unversioned license identifier.
    """
    templates = []
    for usage, variants in (("permissive", _PERMISSIVE), ("copyleft", _COPYLEFT)):
        templates += [
            Template(name, usage, text) for name in variants for text in variants[name]
        ]
    for short_name, (name, versions) in _GNU.items():
        notices = f"under the {name}", f"under the terms of the {name}"
        templates += [Template(short_name, "copyleft", text) for text in notices]
        for version in versions:
            header = (
                f"you can redistribute it and/or modify it under the terms of the {name} as "
                f"published by the Free Software Foundation, either version {version} of the "
                "License"
            )
            for text in (f"under the {name}, version {version}", header):
                templates.append(
                    Template(f"{short_name}-{float(version)}", "copyleft", text)
                )
    for short_name, (name, usage) in _CREATIVE_COMMONS.items():
        for text in (f"under CC {short_name}", f"Creative Commons {name}"):
            templates.append(Template(f"CC-{short_name}", usage, text))
            for version in ("3.0", "4.0"):
                templates.append(
                    Template(f"CC-{short_name}-{version}", usage, f"{text} {version}")
                )
    usages = {template.license: template.usage for template in templates}
    tags = [
        Template(name, usages[name], f"SPDX-License-Identifier: {name}")
        for name in usages
    ]
    return [
        Template("All-Rights-Reserved", "reserved", "All rights reserved"),
        *templates,
        *tags,
    ]

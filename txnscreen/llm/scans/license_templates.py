"""Notice templates for well-known licenses, using their officially published wording."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice and the key phrases a text must contain to match, regardless of overall similarity."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Phrases that identify a license family in any context, mapped to the family label.
FAMILY_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

SPDX_TAG = "SPDX-License-Identifier:"

# GNU license titles and versions, keyed by SPDX identifier.
_GNU = {
    "gpl-2.0": ("GNU General Public License", "2"),
    "gpl-3.0": ("GNU General Public License", "3"),
    "lgpl-2.1": ("GNU Lesser General Public License", "2.1"),
    "lgpl-3.0": ("GNU Lesser General Public License", "3"),
    "agpl-3.0": ("GNU Affero General Public License", "3"),
}

# Creative Commons license names, keyed by abbreviation.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Other license titles as they appear in one-line statements, keyed by SPDX identifier.
_TITLES = {
    "apache-2.0": "Apache License, Version 2.0",
    "bsd-2-clause": "BSD 2-Clause License",
    "bsd-3-clause": "BSD 3-Clause License",
    "bsl-1.0": "Boost Software License, Version 1.0",
    "cc0-1.0": "CC0 1.0 Universal",
    "epl-2.0": "Eclipse Public License 2.0",
    "isc": "ISC License",
    "mit": "MIT License",
    "mpl-2.0": "Mozilla Public License 2.0",
}

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the above
    copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form
    must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution."""

_GRANT_TEMPLATES = (
    LicenseTemplate(
        "apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at""",
        ("Apache License", "2.0"),
    ),
    LicenseTemplate(
        "bsd-2-clause",
        _BSD,
        ("source and binary forms", "must retain", "must reproduce"),
    ),
    LicenseTemplate(
        "bsd-3-clause",
        f"""{_BSD} Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written permission.""",
        (
            "source and binary forms",
            "must retain",
            "must reproduce",
            "endorse or promote",
        ),
    ),
    LicenseTemplate(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear in
        all copies.""",
        ("for any purpose", "with or without fee"),
    ),
    LicenseTemplate(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute,
        sublicense, and/or sell copies of the Software""",
        ("free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at""",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software""",
        ("unencumbered software", "public domain"),
    ),
)

# The standard notice that no rights are granted. Some open licenses start with it and get both labels.
_ALL_RIGHTS_RESERVED_TEMPLATE = LicenseTemplate(
    "all-rights-reserved", "All rights reserved.", ("All rights reserved",)
)


def standard_templates() -> list[LicenseTemplate]:
    """Return templates for grants, "All rights reserved", GNU headers, one-line statements and SPDX tags."""
    gnu_headers = [
        LicenseTemplate(
            label,
            f"""is free software: you can redistribute it and/or modify it under the terms of the {title} as
            published by the Free Software Foundation, either version {version} of the License""",
            (title, f"version {version}"),
        )
        for label, (title, version) in _GNU.items()
    ]
    titles = [*_TITLES.items()]
    titles += [
        (label, f"{title}, version {version}")
        for label, (title, version) in _GNU.items()
    ]
    for short_name, full_name in _CREATIVE_COMMONS.items():
        for version in ("3.0", "4.0"):
            label = f"cc-{short_name.lower()}-{version}"
            titles += (label, f"CC {short_name} {version}"), (
                label,
                f"Creative Commons {full_name} {version}",
            )
    statements = [
        LicenseTemplate(label, f"under {title}", (title,)) for label, title in titles
    ]
    tag_texts = {label: f"{SPDX_TAG} {label}" for label, _ in titles}
    tags = [LicenseTemplate(label, text, (text,)) for label, text in tag_texts.items()]
    return [
        *_GRANT_TEMPLATES,
        _ALL_RIGHTS_RESERVED_TEMPLATE,
        *gnu_headers,
        *statements,
        *tags,
    ]

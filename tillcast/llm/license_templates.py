"""Default name and notice templates for the licence scanner."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text that identifies a licence. A match must contain all ``key_phrases`` word for word."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


def name(label: str, phrase: str) -> LicenseTemplate:
    """Create a template that requires an exact phrase match on the words of ``phrase``."""
    return LicenseTemplate(label, phrase, (phrase,))


# The names of the four most common licence families.
COMMON_LICENSE_NAMES = (
    name("gpl", "GNU General Public License"),
    name("apache", "Apache License"),
    name("cc-by", "CC BY"),
    name("mit", "MIT License"),
)

# Additional licence names and the SPDX identifiers used in source files.
ADDITIONAL_LICENSE_NAMES = (
    name("agpl", "GNU Affero General Public License"),
    name("lgpl", "GNU Lesser General Public License"),
    name("gfdl", "GNU Free Documentation License"),
    name("mpl", "Mozilla Public License"),
    name("epl", "Eclipse Public License"),
    name("cc-by", "Creative Commons Attribution"),
    name("cc-by-nc", "CC BY-NC"),
    name("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    name("cc-by-nd", "CC BY-ND"),
    name("cc-by-sa", "CC BY-SA"),
    name("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    name("cc0", "CC0 1.0"),
    *(
        name(family.lower(), f"SPDX-License-Identifier: {family}")
        for family in (
            "AGPL",
            "Apache",
            "BSD",
            "EPL",
            "GPL",
            "ISC",
            "LGPL",
            "MIT",
            "MPL",
            "Unlicense",
            "Zlib",
        )
    ),
)

# The opening text of each licence's standard notice, as officially published.
NOTICES = (
    LicenseTemplate(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        ("Apache", "in compliance with"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.",
        ("source and binary forms", "are permitted provided"),
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        ("can redistribute it", "GNU General Public"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        ("for any purpose", "with or without fee is hereby granted"),
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell",
        ("is hereby granted, free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
        ("is subject to the terms", "Mozilla Public"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
        ("free and unencumbered", "public domain"),
    ),
    LicenseTemplate(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely, subject to the following restrictions",
        ("including commercial applications", "redistribute it freely"),
    ),
)

DEFAULT_TEMPLATES = (*COMMON_LICENSE_NAMES, *ADDITIONAL_LICENSE_NAMES, *NOTICES)

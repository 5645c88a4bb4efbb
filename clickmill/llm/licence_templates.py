"""Templates for the licence scan: licence names and sentences from standard notices."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenceTemplate:
    """Text that identifies a licence. By default, the entire text must match word for word.

    If ``phrases`` are given, only they must match exactly, and at least a ``min_coverage`` fraction
    of the template's words must appear near their expected positions.
    """

    label: str
    text: str
    phrases: tuple[str, ...] = ()
    min_coverage: float = 0.75


# Standard names of the three most common licence families.
FAMILY_NAMES = (
    LicenceTemplate("mit", "mit license"),
    LicenceTemplate("apache", "apache license"),
    LicenceTemplate("gpl", "general public license"),
)

# Other names and short identifiers.
OTHER_NAMES = (
    LicenceTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenceTemplate("apache", "SPDX-License-Identifier: Apache"),
    LicenceTemplate("gpl", "SPDX-License-Identifier: GPL"),
    LicenceTemplate("lgpl", "SPDX-License-Identifier: LGPL"),
    LicenceTemplate("agpl", "SPDX-License-Identifier: AGPL"),
    LicenceTemplate("bsd", "SPDX-License-Identifier: BSD"),
    LicenceTemplate("lgpl", "Lesser General Public License"),
    LicenceTemplate("agpl", "Affero General Public License"),
    LicenceTemplate("mpl", "Mozilla Public License"),
    LicenceTemplate("epl", "Eclipse Public License"),
    LicenceTemplate("bsd", "BSD license"),
    LicenceTemplate("cc-by", "CC BY 4.0"),
    LicenceTemplate("cc-by-sa", "CC BY-SA"),
    LicenceTemplate("cc-by-nc", "CC BY-NC"),
    LicenceTemplate("cc-by-nd", "CC BY-ND"),
    LicenceTemplate("cc0", "CC0 1.0"),
    LicenceTemplate("proprietary", "all rights reserved"),
)

# Sentences from the licences' standard notices.
NOTICES = (
    LicenceTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
        ("permission is hereby granted", "free of charge"),
    ),
    LicenceTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("apache license", "2.0"),
        min_coverage=0.6,
    ),
    LicenceTemplate("gpl-2.0", "GNU General Public License, version 2"),
    LicenceTemplate("gpl-3.0", "GNU General Public License, version 3"),
    LicenceTemplate(
        "gpl-2.0",
        "under the terms of the GNU General Public License as published by the Free Software"
        " Foundation; either version 2 of the License",
        ("gnu general public license", "version 2"),
    ),
    LicenceTemplate(
        "gpl-3.0",
        "under the terms of the GNU General Public License as published by the Free Software"
        " Foundation, either version 3 of the License",
        ("gnu general public license", "version 3"),
    ),
    LicenceTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenceTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
        ("for any purpose", "is hereby granted"),
    ),
    LicenceTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("public domain",),
    ),
    LicenceTemplate(
        "cc-by-nc",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        ("creative commons", "attribution noncommercial"),
        min_coverage=0.5,
    ),
    LicenceTemplate(
        "cc-by-sa",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        ("creative commons", "attribution sharealike"),
        min_coverage=0.5,
    ),
)

TEMPLATES = (*FAMILY_NAMES, *OTHER_NAMES, *NOTICES)

"""Reference texts for licence classifier training and template matching."""

from __future__ import annotations

from typing import NamedTuple


class LicenceFamily(NamedTuple):
    """A licence family's known names and excerpts from its published notices."""

    names: tuple[str, ...]
    notices: tuple[str, ...] = ()


def _gnu_family(name: str, *short_names: str) -> LicenceFamily:
    notice = (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {name}"
        " as published by the Free Software Foundation."
    )
    return LicenceFamily((name, *short_names), (notice,))


def _creative_commons_family(*variants: tuple[str, str]) -> LicenceFamily:
    return LicenceFamily(
        tuple(
            name
            for code, terms in variants
            for name in (f"CC {code}", f"Creative Commons {terms}")
        )
    )


LICENCE_FAMILIES = {
    "MIT": LicenceFamily(
        ("MIT License", "Expat License"),
        (
            "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
            " associated documentation files, to deal in the Software without restriction.",
        ),
    ),
    "Apache": LicenceFamily(
        ("Apache License", "Apache Software License", "Apache-2.0"),
        (
            "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance"
            " with the License.",
        ),
    ),
    "BSD": LicenceFamily(
        ("BSD License", "BSD-style license", "BSD 2-Clause", "BSD 3-Clause"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted"
            " provided that the following conditions are met.",
        ),
    ),
    "ISC": LicenceFamily(
        ("ISC License",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
            " is hereby granted.",
        ),
    ),
    "MPL": LicenceFamily(
        ("Mozilla Public License", "MPL-2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    "GPL": _gnu_family(
        "GNU General Public License", "GNU GPL", "GPL-2.0", "GPL-3.0", "GPLv2", "GPLv3"
    ),
    "LGPL": _gnu_family(
        "GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1", "LGPL-3.0"
    ),
    "AGPL": _gnu_family("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0"),
    "CC-BY": _creative_commons_family(("BY", "Attribution")),
    "CC-BY-SA": _creative_commons_family(("BY-SA", "Attribution-ShareAlike")),
    "CC-BY-ND": _creative_commons_family(("BY-ND", "Attribution-NoDerivatives")),
    "CC-BY-NC": _creative_commons_family(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ),
    "public-domain": LicenceFamily(
        ("CC0", "Unlicense", "Public Domain Dedication"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
        ),
    ),
    "proprietary": LicenceFamily(
        (),
        (
            "All rights reserved.",
            "No part of this publication may be reproduced without the prior written permission of the publisher.",
            "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
        ),
    ),
}

# Licence statement templates, formatted with a licence name.
STATEMENT_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}, Version 2.0.",
    "This work is licensed under a {} 4.0 International License.",
    "This work is licensed under the {}, version 3.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "Content is available under {} 4.0 unless otherwise noted.",
    "Use of this source code is governed by the {}.",
    "SPDX-License-Identifier: {}",
)

# Copyright headers that can precede any licence notice.
COPYRIGHT_LINES = (
    "Copyright (c) the authors.",
    "Copyright the contributors. All rights reserved.",
)

# Licences outside the families above; the second half are fictitious.
OTHER_LICENCES = (
    "Eclipse Public License",
    "Artistic License",
    "Boost Software License",
    "GNU Free Documentation License",
    "Open Database License",
    "SIL Open Font License",
    "Harbour Community License",
    "Tidewater Research License",
    "Lantern General Use Agreement",
    "Quayside Source Code License",
    "Orchard Commons Terms",
    "Meridian EULA",
)

# Hard negatives: ordinary sentences that share vocabulary with licence notices.
NON_LICENCE_SENTENCES = (
    "She studied at MIT and later did some work for a software company.",
    "Er kam mit dem Zug und ging mit uns essen.",
    "The Apache web server reads this file when it starts.",
    "A gnu is a large antelope that lives under the open sky.",
    "The park is open to the general public free of charge.",
    "He lost his driving license and was released under supervision.",
    "All seats are reserved, and the rights of passengers are posted at the door.",
    "The House of Commons praised the creative industries.",
    "Version 2.0 was released in May and version 3 is available now.",
    "A 50 cc engine is permitted without a license.",
    "Ask for permission before you copy or distribute the minutes.",
    "The restaurant is fully licensed and under new management.",
    "This work is subject to the following conditions of the weather.",
    "BSD and GNU tools differ in the options that they take.",
)

# Words too common to be useful features on their own.
STOP_WORDS = frozenset(
    "a all an and any are as at be by c can for from he in into is it may no not of on or she that the this to v"
    " was with you".split()
)

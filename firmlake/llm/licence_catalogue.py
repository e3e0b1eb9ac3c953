"""Supported licence families and the training text for the licence classifier."""

from typing import NamedTuple


class Licence(NamedTuple):
    """A licence with its SPDX id, the ``names`` used for it in notices, and ``passages`` from its standard text."""

    family: str
    identifier: str
    names: tuple[str, ...] = ()
    passages: tuple[str, ...] = ()


def _gnu_licences(family: str, title: str, *versions: str) -> list[Licence]:
    grant = f"you can redistribute it and/or modify it under the terms of the GNU {title} as published by the"
    licences = [
        Licence(
            family,
            family,
            (f"the GNU {title}", f"the {family}"),
            (f"{grant} Free Software Foundation",),
        )
    ]
    for version in versions:
        short = version.removesuffix(".0")
        names = (
            f"the GNU {title}, version {short}",
            f"{family}-{version}",
            f"{family}v{short}",
            f"{family} v{short}",
        )
        licences.append(Licence(family, f"{family}-{version}", names))
    return licences


def _creative_commons_licences(code: str, title: str) -> list[Licence]:
    family = f"CC-{code}"
    names = (f"CC {code}", f"the Creative Commons {title}")
    return [
        Licence(family, family, tuple(f"{name} License" for name in names)),
        *(
            Licence(family, f"{family}-{v}", tuple(f"{name} {v}" for name in names))
            for v in ("3.0", "4.0")
        ),
    ]


# Licence names and excerpts from the standard texts and headers, as published by the licence stewards.
LICENCES = (
    Licence(
        "MIT",
        "MIT",
        ("the MIT License", "the Expat License"),
        (
            "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
            " associated documentation files, to deal in the Software without restriction",
            "The above copyright notice and this permission notice shall be included in all copies or substantial"
            " portions of the Software.",
        ),
    ),
    Licence("Apache", "Apache", ("the Apache License", "the Apache Software License")),
    Licence(
        "Apache",
        "Apache-2.0",
        ("the Apache License, Version 2.0", "the Apache License 2.0", "Apache-2.0"),
        (
            "Unless required by applicable law or agreed to in writing, software distributed under the License is"
            ' distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND',
        ),
    ),
    Licence(
        "BSD",
        "BSD",
        ("the BSD License", "a BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
            " that the following conditions are met",
        ),
    ),
    Licence("BSD", "BSD-2-Clause", ("BSD-2-Clause", "the Simplified BSD License")),
    Licence("BSD", "BSD-3-Clause", ("BSD-3-Clause", "the New BSD License")),
    Licence(
        "ISC",
        "ISC",
        ("the ISC License",),
        (
            "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
            " hereby granted",
        ),
    ),
    *_gnu_licences("GPL", "General Public License", "2.0", "3.0"),
    *_gnu_licences("LGPL", "Lesser General Public License", "2.1", "3.0"),
    *_gnu_licences("AGPL", "Affero General Public License", "3.0"),
    Licence("MPL", "MPL", ("the Mozilla Public License",)),
    Licence(
        "MPL",
        "MPL-2.0",
        (
            "the Mozilla Public License, v. 2.0",
            "the Mozilla Public License 2.0",
            "MPL-2.0",
        ),
    ),
    *_creative_commons_licences("BY", "Attribution"),
    *_creative_commons_licences("BY-SA", "Attribution-ShareAlike"),
    *_creative_commons_licences("BY-ND", "Attribution-NoDerivatives"),
    *_creative_commons_licences("BY-NC", "Attribution-NonCommercial"),
    *_creative_commons_licences("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    *_creative_commons_licences("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    Licence(
        "public-domain",
        "CC0-1.0",
        ("CC0", "the CC0 1.0 Universal Public Domain Dedication"),
    ),
    Licence(
        "public-domain",
        "Unlicense",
        ("the Unlicense",),
        ("This is free and unencumbered software released into the public domain.",),
    ),
    Licence(
        "proprietary",
        "proprietary",
        passages=(
            "All rights reserved.",
            "No part of this publication may be reproduced without the prior written permission of the publisher.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        ),
    ),
)

# Common notice phrasings, with a placeholder for the licence name.
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
    "Text is available under {}; additional terms may apply.",
    "Use of this source code is governed by {} that can be found in the LICENSE file.",
    "Copyright (c) the authors. Published under {}.",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Names outside the catalogue, so the classifier does not infer a family from the notice template alone.
UNLISTED_NAMES = (
    "the Example Public License, version 2.0",
    "the Sample License 3.0",
    "the Open Specimen License, version 4.0",
    "a commercial agreement",
    "the same terms as the original",
)

# Sentences that use licence vocabulary but are not licence notices.
HARD_NEGATIVES = (
    "You need a license to drive, and the general public knows it.",
    "The prisoner was released under the terms of an amnesty.",
    "Researchers at MIT published the work.",
    "Sie kam mit dem Zug und ging mit uns.",
    "The Apache web server, version 2.0, was released in April.",
    "GNU and BSD tools differ in their options.",
    "Mozilla released version 3.0 of the software to the public.",
    "All seats are reserved, and all have the same rights.",
    "The House of Commons debated the creative industries.",
    "Send it by mail and cc the authors.",
    "The attribution of this work is disputed.",
    "Permission to build is hereby granted by the council.",
    "The domain is free for any person to use.",
)

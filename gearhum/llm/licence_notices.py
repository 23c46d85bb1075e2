"""Public licence notice templates, and labelled training examples generated from them."""

from itertools import cycle

UNKNOWN = "unknown"

# Common names and identifiers for each licence family.
LICENCE_NAMES = {
    "MIT": ("the MIT License", "MIT", "the Expat License"),
    "Apache": (
        "the Apache License, Version 2.0",
        "Apache-2.0",
        "the Apache Software License",
    ),
    "BSD": ("the BSD License", "BSD-3-Clause", "BSD-2-Clause", "a BSD-style license"),
    "ISC": ("the ISC License", "ISC"),
    "MPL": ("the Mozilla Public License, v. 2.0", "MPL-2.0"),
    "GPL": (
        "the GNU General Public License",
        "the GNU GPL version 2",
        "GPL-3.0",
        "GPLv3",
    ),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU LGPL version 3",
        "LGPL-2.1",
    ),
    "AGPL": (
        "the GNU Affero General Public License",
        "the GNU AGPL version 3",
        "AGPL-3.0",
    ),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": ("CC BY-SA 4.0", "the Creative Commons Attribution-ShareAlike License"),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 3.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "public-domain": (
        "CC0 1.0 Universal",
        "the Unlicense",
        "the Public Domain Dedication",
    ),
}

# Common licence grant statements, with a placeholder for the licence name.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "This work is licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "Text is available under {}.",
    "Use of this source code is governed by {}.",
    "SPDX-License-Identifier: {}",
)

# Excerpts from the licence texts and their standard headers.
NOTICES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction.",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    "Apache": (
        "You may not use this file except in compliance with the License. You may obtain a copy of "
        "the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the "
        'License is distributed on an "AS IS" BASIS.',
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met.",
        "Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    **{
        family: (
            "This program is free software: you can redistribute it and/or modify it under the "
            f"terms of {LICENCE_NAMES[family][0]} as published by the Free Software Foundation.",
            f"You should have received a copy of {LICENCE_NAMES[family][0]} along with this program.",
        )
        for family in ("GPL", "LGPL", "AGPL")
    },
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Proprietary and confidential. Unauthorized copying of this file is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
}

# Synthetic sentences that mention a licence without granting it.
MENTION_TEMPLATES = (
    "The talk compared {} with older agreements.",
    "What does {} mean for a small company?",
    "A lawyer explained the history of {} last week.",
)

# Synthetic non-licence text. Many are hard negatives that share vocabulary with real notices.
NEGATIVE_EXAMPLES = (
    "The motorist lost a license after the accident.",
    "Only licensed electricians may work under this roof.",
    "The prisoner was released under supervision in May.",
    "The album was released under a different title.",
    "Food was distributed under the terms of the ceasefire.",
    "Parking is available under the bridge.",
    "All tables were reserved for the wedding.",
    "The court defended the rights of all workers.",
    "The museum is open to the general public, free of charge.",
    "They studied at MIT and later ran an Apache web server.",
    "Version 2.0 of the program fixes 3 faults, and version 4.0 is planned.",
    "The House of Commons praised the creative industries.",
    "You may not park here without written permission.",
    "Make a copy of the file before you modify the source code.",
    "The software foundation published its yearly report.",
    "The city is governed by a council, subject to national law.",
    "A herd of gnu crossed the river in poor conditions.",
    "Licensed under the local fishing act.",
    "Thank you for reading.",
    "",
)

# Text that commonly surrounds a notice within the same paragraph.
CONTEXT_TEMPLATES = (
    "Copyright (c) 2020 The Authors. {}",
    "{} See the accompanying file for details.",
    "{} Contact us if you have questions about this project.",
    "Photo by a reader, version 3. {}",
    "This page was last edited in March. {} Other terms may apply.",
)


def templates() -> list[tuple[str, str]]:
    """Return the (family, text) templates used to confirm predictions."""
    aliases = [
        (family, name) for family, names in LICENCE_NAMES.items() for name in names
    ]
    grants = [
        (family, grant.format(name))
        for family, name in aliases
        for grant in GRANT_TEMPLATES
    ]
    return grants + [
        (family, text) for family, texts in NOTICES.items() for text in texts
    ]


def generate_augmented_examples() -> list[tuple[str, str]]:
    """Generate extra (family, text) examples: templates with surrounding context, and negatives."""
    names = [name for names in LICENCE_NAMES.values() for name in names]
    negatives = [(UNKNOWN, text) for text in NEGATIVE_EXAMPLES]
    mentions = [
        (UNKNOWN, mention.format(name))
        for name in names
        for mention in MENTION_TEMPLATES
    ]
    to_oversample = [
        (family, text) for family, texts in NOTICES.items() for text in texts
    ] + negatives
    pairs = [*zip(templates() + mentions, cycle(CONTEXT_TEMPLATES))]
    pairs += [
        (example, context) for example in to_oversample for context in CONTEXT_TEMPLATES
    ]
    augmented = [(family, context.format(text)) for (family, text), context in pairs]
    return list(dict.fromkeys(negatives + mentions + augmented))

"""Reference text for identifying licences: common names and clauses from their published texts."""

LICENSE_NAMES = {
    "MIT": [
        "the MIT License",
        "the MIT Licence",
        "SPDX-License-Identifier: MIT",
        "License: MIT",
    ],
    "Apache": ["the Apache License, Version 2.0", "the Apache License", "Apache-2.0"],
    "BSD": ["the BSD License", "BSD-3-Clause", "BSD-2-Clause", "a BSD-style license"],
    "ISC": ["the ISC License", "SPDX-License-Identifier: ISC"],
    "MPL": ["the Mozilla Public License", "MPL-2.0"],
    "EPL": ["the Eclipse Public License", "EPL-2.0", "EPL-1.0"],
    "GPL": [
        "the GNU General Public License",
        "the GNU GPL",
        "GPL-3.0",
        "GPL-2.0",
        "the GPLv3",
    ],
    "LGPL": [
        "the GNU Lesser General Public License",
        "the GNU LGPL",
        "LGPL-2.1",
        "LGPL-3.0",
    ],
    "AGPL": ["the GNU Affero General Public License", "the GNU AGPL", "AGPL-3.0"],
    "CC-BY": ["CC BY 4.0", "CC BY 3.0", "the Creative Commons Attribution 4.0 License"],
    "CC-BY-SA": ["CC BY-SA 4.0", "CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "CC-BY-ND": [
        "CC BY-ND 4.0",
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
    ],
    "CC-BY-NC": [
        "CC BY-NC 4.0",
        "CC BY-NC",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
    ],
    "public-domain": ["CC0 1.0 Universal", "CC0-1.0", "the Unlicense"],
    "proprietary": ["a proprietary license"],
}

CLAUSES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ],
    "Apache": [
        "Unless required by applicable law or agreed to in writing, software distributed under "
        'the License is distributed on an "AS IS" BASIS',
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ],
    "MPL": [
        "If a copy of the MPL was not distributed with this file, You can obtain one"
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation",
    ],
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "dedicated to the public domain",
    ],
    "proprietary": [
        "All rights reserved",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        "No part of this publication may be reproduced without prior written permission",
    ],
}

# Common licence notice phrasings, with a placeholder for the licence name.
NOTICE_TEMPLATES = [
    "{}",
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "This work is licensed under {}, version 3.",
    "Distributed under the terms of {}, version 2 or later.",
    "Content is available under {} unless otherwise noted.",
    "Use of this source code is governed by {} that can be found in the LICENSE file.",
    "Licensed under {}; you may not use this file except in compliance with the License.",
]

# Negative examples: names that fit a notice template but belong to no supported family.
OTHER_LICENSE_NAMES = [
    "the Artistic License",
    "the Open Government Licence",
    "the Boost Software License, Version 1.0",
    "the Academic Free License, Version 2.0",
    "a general license",
    "a public license",
    "state law",
    "the following conditions",
]

# Distractor sentences that use licence vocabulary in unrelated contexts.
NON_LICENSE_SENTENCES = [
    "The general public may apply for a fishing license at the town hall.",
    "She studied at MIT before she got a license to practise.",
    "Version 2.0 of the Apache web server was released under great pressure.",
    "All seats are reserved, and the rights of passengers are listed below.",
    "A gnu is a lesser known antelope.",
    "The House of Commons debated the attribution of creative work.",
    "Send the file by mail and put the office in cc.",
    "The solar eclipse drew the public to the free exhibition.",
    "Der Vertrag wurde mit dem Verlag geschlossen.",
    "The domain is public, but the software is not documented.",
]

"""Licence notices as they are commonly written, by family (SPDX names)."""

#: Short notices and opening paragraphs. ``{name}`` stands for any holder or work.
NOTICES = {
    "MIT": [
        "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO "
        "THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software.",
    ],
    "Apache-2.0": [
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on "
        "an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, worldwide, "
        "non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of, "
        "publicly display, publicly perform, sublicense, and distribute the Work and such Derivative Works in Source or "
        "Object form.",
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
        "You should have received a copy of the GNU General Public License along with this program. If not, see "
        "<https://www.gnu.org/licenses/>.",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
    ],
    "AGPL": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
        "published by the Free Software Foundation",
    ],
    "BSD": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ],
    "MPL-2.0": [
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "Zlib": [
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software.",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions:",
    ],
    "ISC": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code "
        "form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC0": [
        "Released under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this "
        "work under the CC0 1.0 Universal Public Domain Dedication.",
    ],
}

#: Names by which short statements refer to a licence.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 license"],
    "GPL": ["GNU General Public License", "GNU GPL, version 2", "GPL v3"],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL, version 2.1", "LGPL v3"],
    "AGPL": ["GNU Affero General Public License", "AGPL v3"],
    "BSD": ["BSD License", "BSD 2-Clause License", "New BSD License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "MPL 2.0"],
    "Zlib": ["zlib License"],
    "ISC": ["ISC License"],
    "Unlicense": ["Unlicense"],
    "CC-BY": ["Creative Commons Attribution License 4.0", "Creative Commons Attribution 3.0 Unported License"],
    "CC-BY-SA": ["Creative Commons Attribution-ShareAlike License 4.0", "Creative Commons Attribution-ShareAlike 3.0 Unported License"],
    "CC-BY-NC": ["Creative Commons Attribution-NonCommercial License 4.0", "Creative Commons Attribution-NonCommercial 3.0 Unported License"],
    "CC0": ["CC0 1.0 Universal", "Creative Commons Zero license"],
}
STATEMENTS = ["available under the {name}", "distributed under the terms of the {name}", "it is licensed under the {name}"]

#: Everyday sentences about licences and terms that put no work under a licence.
EVERYDAY = [
    "He lost his driving licence after the accident.", "She has a licence to run a bar in this town.",
    "The city revoked the licence of the taxi company.", "A fishing license costs ten dollars a year.",
    "You need a license to carry a gun under the law of this state.", "Under the terms of the treaty the border was moved.",
    "The bank was granted a licence by the regulator under the Act of 1987.", "Poetic license allows a writer to bend the rules.",
    "The police checked the license plate of the car.", "The Act, in the version of 2004, applies to all shops that sell tobacco.",
    "The television licence fee will rise next year.", "They sell wine without a licence.", "A copy of the letter was sent to the court.",
    "Pilots must renew their licence every two years under the terms of the rules.", "This version of the story is free of errors.",
    "The land was sold under the terms of the will.", "Prisoners were freed under the terms of the peace of 1763.",
    "The shop may sell tobacco under the terms of the Act of 1998.", "Workers are paid under the terms of the contract.",
    "Doctors are licensed to practise by the state.", "The licensing hours of pubs were extended.",
]

#: Notices of licences outside the families above; they teach the classifier what an unknown licence looks like.
OTHER_NOTICES = [
    "Licensed under the {name} License.", "This work is licensed under the {name} Public License, version 3.",
    "Released under the {name} licence, version 1.0.", "Use of this file is subject to the {name} end user agreement.",
    "All rights reserved. {name} may not be copied, modify or distribute this software without permission of the holder.",
    "This program is distributed under the terms of the {name} license.", "Licensed under {name} 4.0.",
    "available under the {name} License 2.0", "distributed under the terms of the {name} Community License",
]

"""Texts by which software and content licences are recognised."""

#: (licence family, SPDX identifier, text): the notices and the telling passages of common licences.
LICENSE_TEXTS: tuple[tuple[str, str, str], ...] = (
    ("MIT", "MIT", "Released under the MIT License."),
    ("MIT", "MIT", "Licensed under the MIT License."),
    ("MIT", "MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache", "Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache", "Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("BSD", "BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD", "BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD", "BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("ISC", "ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("GPL", "GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL", "GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL", "GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL", "LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL", "LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL", "AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("EPL", "EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("Boost", "BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Zlib", "Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software."),
    ("CC", "CC0-1.0", "has waived all copyright and related or neighboring rights to this work"),
    ("MPL", "MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC", "CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC", "CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC", "CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC", "CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC", "CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC", "CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC", "CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("Unlicense", "Unlicense", "This is free and unencumbered software released into the public domain."),
)

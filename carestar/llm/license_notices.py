"""License notices as projects print them: SPDX identifier, text, and the words that tell it from its relatives."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
 following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions
 and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of
 conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_GNU = """ as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."""
_GNU_PROGRAM = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}" + _GNU
_GNU_LIBRARY = "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License" + _GNU

NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0.", "apache 2.0"),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
     compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
     Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
     on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
     the specific language governing permissions and limitations under the License.""", "apache"),
    ("MIT", "Released under the MIT License.", "mit"),
    ("MIT", "Licensed under the MIT License.", "mit"),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
     associated documentation files (the "Software"), to deal in the Software without restriction, including without
     limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
     Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
     The above copyright notice and this permission notice shall be included in all copies or substantial portions of
     the Software.""", "sublicense substantial"),
    ("ISC", "Licensed under the ISC License.", "isc"),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
     granted, provided that the above copyright notice and this permission notice appear in all copies.""", "fee appear"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License.", "bsd 2clause"),
    ("BSD-2-Clause", _BSD, "reproduce"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License.", "bsd 3clause"),
    ("BSD-3-Clause", _BSD + """ Neither the name of the copyright holder nor the names of its contributors may be used to endorse
     or promote products derived from this software without specific prior written permission.""", "neither endorse promote"),
    *((f"GPL-{version}.0", text, f"gnu general {version}") for version in (2, 3) for text in (
        f"This work is licensed under the GNU General Public License, version {version}.",
        _GNU_PROGRAM.format("General Public License", version))),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3.", "affero 3"),
    ("AGPL-3.0", _GNU_PROGRAM.format("Affero General Public License", 3), "affero 3"),
    ("LGPL-2.1", _GNU_LIBRARY.format(2.1), "lesser 2.1"),
    ("LGPL-3.0", _GNU_LIBRARY.format(3), "lesser 3"),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
     MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""", "mozilla"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0.", "by 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License.", "attribution 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0.", "by-sa 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
     "attribution-sharealike 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0.", "by-nc 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
     "attribution-noncommercial 4.0"),
]

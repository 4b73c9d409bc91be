"""Signatures of licenses over lower-case words separated by single spaces.

``NAMES`` and ``NOTICES`` find where a text refers to a license; ``TEXTS``
recognises the headers, grants and conditions of the licenses themselves.
"""

from __future__ import annotations

#: Names of licenses as regular expressions over normalised words, and their labels.
NAMES = {
    r"mit": "mit",
    r"(expat|x11)": "mit",
    r"apache( software)?( license)?( version)? 2( 0)?": "apache-2",
    r"apache( software)?( license)?( version)? 1( \d)?": "apache-1",
    r"apache": "apache",
    r"(gnu )?(affero general public|affero gpl|agpl)( license)?( version| v)? ?3( 0)?": "agpl-3",
    r"(gnu )?(affero general public|agpl)": "agpl",
    r"(gnu )?(lesser general public|library general public|lesser gpl|lgpl)( license)?( version| v)? ?2( \d)?": "lgpl-2",
    r"(gnu )?(lesser general public|lesser gpl|lgpl)( license)?( version| v)? ?3( 0)?": "lgpl-3",
    r"(gnu )?(lesser general public|library general public|lgpl)": "lgpl",
    r"(gnu )?(general public|gpl)( license)?( version| v)? ?2( 0)?": "gpl-2",
    r"(gnu )?(general public|gpl)( license)?( version| v)? ?3( 0)?": "gpl-3",
    r"(gnu general public|gnu gpl|gpl)": "gpl",
    r"(gnu free documentation|gfdl)( license)?( version)?( 1( \d)?)?": "gfdl",
    r"(bsd 2 clause|2 clause bsd|simplified bsd|freebsd)": "bsd-2",
    r"(bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)": "bsd-3",
    r"(bsd 4 clause|4 clause bsd|original bsd)": "bsd-4",
    r"(0bsd|zero clause bsd)": "0bsd",
    r"bsd": "bsd",
    r"(mozilla public|mpl)( license)?( version)? 2( 0)?": "mpl-2",
    r"(mozilla public|mpl)( license)?( version)? 1( \d)?": "mpl-1",
    r"(mozilla public|mpl)": "mpl",
    r"(eclipse public|epl)( license)?( version| v)? ?2( 0)?": "epl-2",
    r"(eclipse public|epl)( license)?( version| v)? ?1( 0)?": "epl-1",
    r"(eclipse public|epl)": "epl",
    r"(common development and distribution|cddl)": "cddl",
    r"(common public attribution|cpal)": "cpal",
    r"(european union public|eupl)": "eupl",
    r"(isc|internet systems consortium)": "isc",
    r"(boost software|bsl)": "boost",
    r"zlib": "zlib",
    r"(unlicense|the unlicense)": "unlicense",
    r"wtfpl": "wtfpl",
    r"artistic( license)? 2( 0)?": "artistic-2",
    r"artistic": "artistic",
    r"(python software foundation|psf)": "psf",
    r"php( license)?": "php",
    r"(postgresql|postgres)": "postgresql",
    r"ruby": "ruby",
    r"(sil open font|ofl)": "ofl",
    r"(microsoft public|ms pl)": "ms-pl",
    r"(microsoft reciprocal|ms rl)": "ms-rl",
    r"(server side public|sspl)": "sspl",
    r"(business source|busl)": "busl",
    r"(open database|odbl)": "odbl",
    r"(open data commons attribution|odc by)": "odc-by",
    r"(community data license agreement|cdla)": "cdla",
    r"(creative commons|cc) (attribution|by) (non ?commercial|nc) (share ?alike|sa)": "cc-by-nc-sa",
    r"(creative commons|cc) (attribution|by) (non ?commercial|nc) (no ?deriv(ative)?s?|nd)": "cc-by-nc-nd",
    r"(creative commons|cc) (attribution|by) (non ?commercial|nc)": "cc-by-nc",
    r"(creative commons|cc) (attribution|by) (share ?alike|sa)": "cc-by-sa",
    r"(creative commons|cc) (attribution|by) (no ?deriv(ative)?s?|nd)": "cc-by-nd",
    r"(creative commons|cc) (attribution|by)": "cc-by",
    r"(creative commons zero|cc zero|cc0)": "cc0",
    r"creative commons": "cc",
}

#: How texts refer to a license; {} stands for its name.
NOTICES = (
    r"(licen[sc]ed|released|distributed|available|published|provided|covered) (under|by|with)"
    r"( the)?( terms of)?( the)? {}( public)?( licen[sc]e)?",
    r"(subject to|under|see|by) the( terms of the)? {}( public)? licen[sc]e",
    r"spdx licen[sc]e identifier {}",
    r"licen[sc]e( is| type)? {}",
)

#: Sentences of license texts and file headers, the more specific of two alike ones first.
TEXTS = {
    # MIT and its relatives
    r"permission is hereby granted free of charge to any person or organization obtaining a copy": "boost",
    r"deal with the software without restriction": "ncsa",
    r"permission is hereby granted free of charge to any person obtaining a copy": "mit",
    r"the above copyright notice and this permission notice shall be included in all copies or substantial "
    r"portions of the software": "mit",
    r"the software is provided as is without warranty of any kind": "mit",
    r"the software shall be used for good not evil": "json",
    # Short permissive grants
    r"with or without fee is hereby granted the software is provided as is and the author disclaims": "0bsd",
    r"permission to use copy modify and or distribute this software for any purpose": "isc",
    r"permission to use copy modify and distribute this software and its documentation for any purpose without fee "
    r"and without a written agreement is hereby granted": "postgresql",
    r"permission to use copy modify (and )?(distribute|distribute and sell) this software and its documentation "
    r"for any purpose": "hpnd",
    r"the origin of this software must not be misrepresented": "zlib",
    r"altered source versions must be plainly marked as such": "zlib",
    r"the png reference library is supplied as is": "libpng",
    r"as long as you retain this notice you can do whatever you want with this stuff": "beerware",
    r"you just do what the fuck you want to": "wtfpl",
    # BSD
    r"all advertising materials mentioning features or use of this software must display": "bsd-4",
    r"neither the name of .{1,80} nor the names of its contributors": "bsd-3",
    r"the name of the author may not be used to endorse or promote products": "bsd-3",
    r"redistribution and use in source and binary forms with or without modification": "bsd",
    r"redistributions in binary form must reproduce the above copyright notice": "bsd",
    # Apache
    r"you may obtain a copy of the license at https? www apache org licenses license 2 0": "apache-2",
    r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free "
    r"irrevocable copyright license": "apache-2",
    r"this product includes software developed (by|at) the apache (software foundation|group)": "apache",
    # GNU licenses
    r"(this program is free software you can redistribute it and or modify it under the terms of )?the gnu affero "
    r"general public license as published by the free software foundation( either)? version 3": "agpl-3",
    r"your modified version must prominently offer all users interacting with it remotely": "agpl-3",
    r"(this library is free software you can redistribute it and or modify it under the terms of )?the gnu "
    r"(lesser|library) general public license as published by the free software foundation( either)? version 2": "lgpl-2",
    r"(this library is free software you can redistribute it and or modify it under the terms of )?the gnu "
    r"lesser general public license as published by the free software foundation( either)? version 3": "lgpl-3",
    r"this version of the gnu lesser general public license incorporates the terms and conditions of version 3": "lgpl-3",
    r"(this program is free software you can redistribute it and or modify it under the terms of )?the gnu "
    r"general public license as published by the free software foundation( either)? version 2": "gpl-2",
    r"(this program is free software you can redistribute it and or modify it under the terms of )?the gnu "
    r"general public license as published by the free software foundation( either)? version 3": "gpl-3",
    r"the gnu general public license is a free copyleft license for software and other kinds of works": "gpl-3",
    r"linking this library statically or dynamically with other modules is making a combined work": "classpath-exception",
    r"this program is free software you can redistribute it and or modify": "gpl",
    r"this library is free software you can redistribute it and or modify": "lgpl",
    r"everyone is permitted to copy and distribute verbatim copies": "gpl",
    r"with no invariant sections no front cover texts and no back cover texts": "gfdl",
    r"make a manual textbook or other functional and useful document free": "gfdl",
    # Other licenses that ask for changes to be shared
    r"this source code form is subject to the terms of the mozilla public": "mpl-2",
    r"if a copy of the mpl was not distributed with this file you can obtain one at": "mpl-2",
    r"the contents of this file are subject to the mozilla public license version 1": "mpl-1",
    r"the accompanying program is provided under the terms of this eclipse public license": "epl",
    r"the accompanying program is provided under the terms of this common public license": "cpl",
    r"the contents of this file are subject to the terms of the common development and distribution license": "cddl",
    r"this software is governed by the cecill( b| c)? license under french law": "cecill",
    r"redistributions in any form must be accompanied by information on how to obtain complete source code": "sleepycat",
    r"state the conditions under which a package may be copied": "artistic-1",
    r"this license establishes the terms under which a given free software package may be copied": "artistic-2",
    r"make the functionality of the program or a modified version available to third parties as a service": "sspl",
    # Licenses of single projects
    r"this license agreement is between the python software foundation": "psf",
    r"products derived from this software may not be called php": "php",
    r"this product includes software developed by the openssl project": "openssl",
    r"this package is an ssl implementation written by eric young": "openssl",
    # Fonts
    r"stimulate worldwide development of collaborative font projects": "ofl",
    r"neither the font software nor any of its individual components in original or modified versions may be sold": "ofl",
    r"this licence allows the licensed fonts to be used studied modified and redistributed freely": "ubuntu-font",
    # Source that may be read but not freely used
    r"create derivative works redistribute and make non production use of the licensed work": "busl",
    r"you may not provide the software to third parties as a hosted or managed service": "elastic-2",
    r"the license does not grant to you the right to sell the software": "commons-clause",
    # Models and data
    r"you agree not to use the model or derivatives of the model": "openrail",
    r"allow users to freely share modify and use this database": "odbl",
    r"contains public sector information licensed under the open government licence": "ogl",
    # Creative Commons
    r"if you remix transform or build upon the material you must distribute your contributions under the same "
    r"license": "cc-by-sa",
    r"if you remix transform or build upon the material you may not distribute the modified material": "cc-by-nd",
    r"you may not use the material for commercial purposes": "cc-by-nc",
    r"you must give appropriate credit provide a link to the license and indicate if changes were made": "cc-by",
    r"copy and redistribute the material in any medium or format": "cc",
    r"has dedicated the work to the public domain by waiving all": "cc0",
    r"has waived all copyright and related or neighboring rights": "cc0",
    # Public domain
    r"this is free and unencumbered software released into the public domain": "unlicense",
    r"anyone is free to copy modify publish use compile sell or distribute this software": "unlicense",
    r"(released|dedicated|placed|is) (into|to|in) the public domain": "public-domain",
    r"no copyright( and related rights)? (is|are) claimed": "public-domain",
    # Rights kept by the owner
    r"this software is the confidential and proprietary information of": "proprietary",
    r"unauthori[sz]ed copying of this file via any medium is strictly prohibited": "proprietary",
    r"no part of this (publication|book|document|work) may be reproduced": "all-rights-reserved",
    r"may not be published broadcast rewritten or redistributed": "all-rights-reserved",
    r"reproduction in whole or in part without( written| prior)* permission is prohibited": "all-rights-reserved",
    r"(may not|must not) be (copied|reproduced|redistributed) without": "all-rights-reserved",
    r"all rights reserved": "all-rights-reserved",
    r"for (personal|private) use only": "personal-use",
    r"(not for|no) commercial use": "non-commercial",
}

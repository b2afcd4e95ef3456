"""Short licence phrases and notices to look for, in lower-case words."""

#: Phrases that name a licence wherever their words stand together.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Other short ways to refer to a licence.
REFERENCES = {
    "apache license 2 0": "apache-2",
    "under the bsd license": "bsd",
    "bsd 2 clause license": "bsd",
    "bsd 3 clause license": "bsd",
    "under the gnu general public license": "gpl",
    "under the terms of the gnu general public license": "gpl",
    "under the gnu gpl": "gpl",
    "under the gpl": "gpl",
    "mozilla public license 2 0": "mpl-2",
    "mozilla public license v 2 0": "mpl-2",
    "mozilla public license version 2 0": "mpl-2",
    "under the isc license": "isc",
    "creative commons attribution 4 0": "cc-by",
    "cc by 4 0": "cc-by",
    "creative commons attribution sharealike 4 0": "cc-by-sa",
    "cc by sa 4 0": "cc-by-sa",
}

#: Licence notices by label: the wording, and key phrases of which one must be in it.
NOTICES = {
    "mit": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and "
        "associated documentation files the software to deal in the software without restriction including "
        "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
        "copies of the software",
        ["free of charge to any person obtaining a copy", "deal in the software without restriction"],
    ),
    "apache-2": (
        "you may not use this file except in compliance with the license you may obtain a copy of the license at "
        "http www apache org licenses license 2 0 unless required by applicable law or agreed to in writing "
        "software distributed under the license is distributed on an as is basis",
        ["apache org licenses license 2 0"],
    ),
    "bsd": (
        "redistribution and use in source and binary forms with or without modification are permitted provided "
        "that the following conditions are met redistributions of source code must retain the above copyright "
        "notice this list of conditions and the following disclaimer",
        ["source and binary forms", "retain the above copyright notice"],
    ),
    "gpl": (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu "
        "general public license as published by the free software foundation",
        ["gnu general public license"],
    ),
    "mpl-2": (
        "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl "
        "was not distributed with this file you can obtain one at",
        ["mozilla public license v 2 0"],
    ),
    "isc": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is "
        "hereby granted provided that the above copyright notice and this permission notice appear in all copies",
        ["with or without fee"],
    ),
    "cc-by": (
        "this work is licensed under a creative commons attribution 4 0 international license",
        ["creative commons attribution 4 0"],
    ),
    "cc-by-sa": (
        "this work is licensed under a creative commons attribution sharealike 4 0 international license",
        ["attribution sharealike"],
    ),
}

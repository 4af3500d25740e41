"""License detection rules, grouped from highest to lowest priority.

Each rule is a line of the form `label ; keywords ; pattern`. The pattern is a regular expression
applied to the text's lowercased words joined by single spaces (`GPL-2.0` becomes `gpl 2 0`) and
must match whole words. It is only evaluated on texts that contain all of its keywords as words.
"""

from typing import NamedTuple

# Generic names of the four most common license families. These are always reported, even when a
# more specific rule matches the same span.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Macros expanded in rule patterns.
_PATTERN_MACROS = {
    "<L>": "licen[cs]e",
    "<V>": "(version |v ?)?",
    "<SPDX>": "spdx license identifier",
    "<GPL>": "general public licen[cs]e",
    "<CC>": "creative commons attribution",
    "<NC>": "non ?commercial",
    "<ND>": "no ?deriv(s|atives|ative works)",
    "<SA>": "share ?alike",
}

# SPDX identifiers and license URLs.
_IDENTIFIERS = """
0bsd ; spdx ; <SPDX> 0bsd
agpl-3.0 ; spdx ; <SPDX> agpl 3 0( only| or later)?
apache-2.0 ; spdx ; <SPDX> apache 2 0
artistic-2.0 ; spdx ; <SPDX> artistic 2 0
bsd-2-clause ; spdx ; <SPDX> bsd 2 clause
bsd-3-clause ; spdx ; <SPDX> bsd 3 clause
bsl-1.0 ; spdx ; <SPDX> bsl 1 0
busl-1.1 ; spdx ; <SPDX> busl 1 1
cc0-1.0 ; spdx ; <SPDX> cc0 1 0
epl-2.0 ; spdx ; <SPDX> epl 2 0
eupl-1.2 ; spdx ; <SPDX> eupl 1 2
gpl-2.0 ; spdx ; <SPDX> gpl 2 0( only| or later)?
gpl-3.0 ; spdx ; <SPDX> gpl 3 0( only| or later)?
isc ; spdx ; <SPDX> isc
lgpl-2.1 ; spdx ; <SPDX> lgpl 2 1( only| or later)?
lgpl-3.0 ; spdx ; <SPDX> lgpl 3 0( only| or later)?
mit ; spdx ; <SPDX> mit(?! 0 )
mit-0 ; spdx ; <SPDX> mit 0
mpl-2.0 ; spdx ; <SPDX> mpl 2 0
ofl-1.1 ; spdx ; <SPDX> ofl 1 1
unlicense ; spdx ; <SPDX> unlicense
zlib ; spdx ; <SPDX> zlib
agpl-3.0 ; gnu agpl ; gnu org licenses agpl( 3 0)?
apache-2.0 ; apache org ; apache org licenses license 2 0
bsd-2-clause ; opensource ; opensource org licenses? bsd 2 clause
bsd-3-clause ; opensource ; opensource org licenses? bsd 3 clause
bsl-1.0 ; boost org ; boost org license 1 0 txt
cc-by ; creativecommons ; creativecommons org licenses by [1-4] [05]
cc-by-nc ; creativecommons ; creativecommons org licenses by nc [1-4] [05]
cc-by-nc-nd ; creativecommons ; creativecommons org licenses by (nc nd|nd nc) [1-4] [05]
cc-by-nc-sa ; creativecommons ; creativecommons org licenses by nc sa [1-4] [05]
cc-by-nd ; creativecommons ; creativecommons org licenses by nd [1-4] [05]
cc-by-sa ; creativecommons ; creativecommons org licenses by sa [1-4] [05]
cc0-1.0 ; creativecommons ; creativecommons org publicdomain zero 1 0
epl-1.0 ; eclipse org ; eclipse org legal epl v10
epl-2.0 ; eclipse org ; eclipse org legal epl (2 0|v20)
gfdl ; gnu fdl ; gnu org (licenses|copyleft) fdl
gpl-2.0 ; gnu org ; gnu org licenses (old licenses )?gpl 2 0
gpl-3.0 ; gnu org ; gnu org licenses gpl 3 0
lgpl-2.1 ; gnu lgpl ; gnu org licenses (old licenses )?lgpl 2 1
lgpl-3.0 ; gnu lgpl ; gnu org licenses lgpl 3 0
mit ; opensource ; opensource org licenses? mit
mpl-2.0 ; mozilla org ; mozilla org mpl 2 0
odbl-1.0 ; opendatacommons ; opendatacommons org licenses odbl
odc-by-1.0 ; opendatacommons ; opendatacommons org licenses by
ogl-uk ; nationalarchives ; nationalarchives gov uk doc open government licence
pddl-1.0 ; opendatacommons ; opendatacommons org licenses pddl
public-domain ; creativecommons ; creativecommons org publicdomain mark 1 0
unlicense ; unlicense org ; unlicense org
wtfpl ; wtfpl net ; wtfpl net
"""

# Phrases from license texts and their standard notices.
_LICENSE_PHRASES = """
agpl-3.0 ; remotely ; all users interacting with it remotely through a computer network
apache-2.0 ; asf ; licensed to the apache software foundation asf under one or more contributor
beerware ; beer ; you can buy me a beer in return
bsd ; redistribution ; redistribution and use in source and binary forms with or without
bsd-3-clause ; neither endorse ; neither the names? of( [^ ]+){1,16} may be used to endorse
bsd-4-clause ; advertising ; all advertising materials mentioning features or use of this software
bsl-1.0 ; hereby ; permission is hereby granted free of charge to any person or organization
cc0-1.0 ; waived ; has waived all copyright and related or neighbou?ring rights
fsfap ; royalty ; are permitted in any medium without royalty provided the copyright notice
fsful ; unlimited ; gives unlimited permission to copy distribute and modify it
gfdl ; invariant ; with no invariant sections (with )?no front cover texts
gpl-2.0 ; gnu either ; gnu <GPL> as published by the free software foundation either version 2
gpl-3.0 ; gnu either ; gnu <GPL> as published by the free software foundation either version 3
agpl-3.0 ; affero ; affero <GPL> as published by the free software foundation either version 3
lgpl-2.1 ; lesser ; lesser <GPL> as published by the free software foundation either version 2 1
lgpl-3.0 ; lesser ; lesser <GPL> as published by the free software foundation either version 3
hpnd ; supporting ; this permission notice appear in supporting documentation
isc ; fee hereby ; distribute this software for any purpose with or without fee is hereby granted
json ; evil ; the software shall be used for good not evil
mit ; hereby ; permission is hereby granted free of charge to any person obtaining a copy
mpl-2.0 ; mpl ; if a copy of the mpl was not distributed with this file
ncsa ; deal restriction ; to deal with the software without restriction
ofl-1.1 ; font reserved ; with reserved font names?
postgresql ; fee hereby ; without fee and without a written agreement is hereby granted
proprietary ; copying prohibited ; unauthori[sz]ed copying of this( [^ ]+){1,6} strictly prohibited
proprietary ; reproduced ; no part of this (publication|book|work|document) may be reproduced
public-domain ; blessing ; in place of a legal notice here is a blessing
unlicense ; unencumbered ; free and unencumbered software released into the public domain
x11 ; consortium ; the name of the x consortium shall not be used in advertising
zlib ; misrepresented ; the origin of this software must not be misrepresented
"""

# License names that specify a version or variant.
_EXACT_NAMES = """
0bsd ; bsd zero ; (zero clause bsd|bsd zero clause)( <L>)?
afl-2.1 ; academic ; academic free <L> <V>2 1
afl-3.0 ; academic ; academic free <L> <V>3 0
agpl-3.0 ; affero ; (gnu )?affero <GPL> <V>3( 0)?
agpl-3.0 ; agpl ; (gnu )?agpl <V>3( 0)?
agpl-3.0 ; agplv3 ; agplv3
apache-1.1 ; apache ; apache (software )?<L> <V>1 1
apache-2.0 ; apache ; apache (software )?<L> <V>2( 0)?
apache-2.0 ; apache ; apache <V>2( 0)? <L>d?
apsl-2.0 ; apple ; apple public source <L> <V>2 0
artistic-1.0 ; artistic ; artistic <L> <V>1 0
artistic-2.0 ; artistic ; artistic <L> <V>2 0
blueoak-1.0.0 ; oak ; blue oak model <L>
bsd-2-clause ; bsd ; (bsd (2|two) clause|(2|two) clause bsd|simplified bsd)( <L>)?
bsd-2-clause ; freebsd ; freebsd <L>
bsd-3-clause ; bsd ; (bsd (3|three) clause|(3|three) clause bsd)( <L>)?
bsd-3-clause ; bsd ; (new|modified|revised) bsd <L>
bsd-4-clause ; bsd ; (bsd (4|four) clause|(4|four) clause bsd|original bsd)( <L>)?
bsl-1.0 ; boost ; boost software <L>( <V>1 0)?
busl-1.1 ; business source ; business source <L>( <V>1 1)?
cc-by-nc ; cc nc ; cc by nc
cc-by-nc ; commons ; <CC> <NC>
cc-by-nc-nd ; cc nc ; cc by nc nd
cc-by-nc-nd ; commons ; <CC> <NC> <ND>
cc-by-nc-sa ; cc nc ; cc by nc sa
cc-by-nc-sa ; commons ; <CC> <NC> <SA>
cc-by-nd ; cc nd ; cc by nd
cc-by-nd ; commons ; <CC> <ND>
cc-by-sa ; cc sa ; cc by sa
cc-by-sa ; commons ; <CC> <SA>
cc-by-nc ; namensnennung ; (creative commons )?namensnennung nicht ?kommerziell
cc-by-nd ; namensnennung ; (creative commons )?namensnennung keine bearbeitung(en)?
cc-by-sa ; namensnennung ; (creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-nc ; commerciale ; (creative commons )?attribution pas d[ ’]utilisation commerciale
cc-by-nd ; attribution pas ; (creative commons )?attribution pas de modification
cc-by-sa ; partage ; (creative commons )?attribution partage dans les mêmes conditions
cc-by-nc ; atribución ; (creative commons )?atribución no ?comercial
cc-by-nd ; atribución ; (creative commons )?atribución sin ?derivadas
cc-by-sa ; atribución ; (creative commons )?atribución compartir ?igual
cc0-1.0 ; cc0 ; (creative commons )?cc0( 1 0)?( universal)?( public domain dedication)?
cc0-1.0 ; commons zero ; creative commons zero
cddl-1.0 ; development distribution ; common development and distribution <L> (cddl )?<V>1 0
cddl-1.1 ; development distribution ; common development and distribution <L> (cddl )?<V>1 1
cdla-permissive ; permissive ; (cdla|community data <L> agreement) permissive
cdla-sharing ; sharing ; (cdla|community data <L> agreement) sharing
cecill-2.1 ; cecill ; cecill (<L> )?<V>2 1
cecill-b ; cecill ; cecill b
cecill-c ; cecill ; cecill c
dl-de-by-2.0 ; datenlizenz ; datenlizenz deutschland namensnennung
dl-de-zero-2.0 ; datenlizenz ; datenlizenz deutschland zero
ecl-2.0 ; educational ; educational community <L> <V>2 0
elastic-2.0 ; elastic ; elastic <L> <V>2( 0)?
epl-1.0 ; eclipse ; eclipse public <L> <V>1 0
epl-2.0 ; eclipse ; eclipse public <L> <V>2 0
eupl-1.1 ; eupl ; eupl <V>1 1
eupl-1.2 ; eupl ; eupl <V>1 2
gfdl-1.2 ; gnu documentation ; gnu free documentation <L> <V>1 2
gfdl-1.3 ; gnu documentation ; gnu free documentation <L> <V>1 3
gpl-1.0 ; gnu general ; gnu <GPL> (version |v ?)1( 0)?
gpl-2.0 ; gnu general ; gnu <GPL> (gpl )?<V>2( 0)?
gpl-2.0 ; gpl ; (gnu )?gpl <V>2( 0)?
gpl-2.0 ; gplv2 ; gplv2
gpl-3.0 ; gnu general ; gnu <GPL> (gpl )?<V>3( 0)?
gpl-3.0 ; gpl ; (gnu )?gpl <V>3( 0)?
gpl-3.0 ; gplv3 ; gplv3
lgpl-2.0 ; gnu library ; gnu library <GPL>( <V>2)?
lgpl-2.1 ; lesser ; (gnu )?lesser <GPL> (lgpl )?<V>2 1
lgpl-2.1 ; lgpl ; (gnu )?lgpl <V>2 1
lgpl-2.1 ; lgplv2 ; lgplv2 1
lgpl-3.0 ; lesser ; (gnu )?lesser <GPL> (lgpl )?<V>3( 0)?
lgpl-3.0 ; lgpl ; (gnu )?lgpl <V>3( 0)?
lgpl-3.0 ; lgplv3 ; lgplv3
lppl-1.3 ; latex ; latex project public <L> (either )?<V>1 3[a-c]?
mit-0 ; mit attribution ; mit no attribution( <L>)?
mpl-1.1 ; mozilla ; mozilla public <L> <V>1 1
mpl-2.0 ; mozilla ; mozilla public <L> <V>2( 0)?
mpl-2.0 ; mpl ; mpl <V>2 0
mulanpsl-2.0 ; mulan ; mulan (psl|permissive software <L>) <V>2
ofl-1.1 ; font ; (sil )?open font <L> <V>1 1
ogl-canada ; government canada ; open government <L> canada
ogl-uk-3.0 ; government ; open government <L> <V>3 0
osl-3.0 ; open software ; open software <L> <V>3 0
polyform-noncommercial ; polyform ; polyform <NC>( <L>)?
polyform-small-business ; polyform ; polyform small business( <L>)?
zpl-2.1 ; zope ; zope public <L> (zpl )?<V>2 1
"""

# Unversioned license names and license family names.
_NAMES = """
afl ; academic ; academic free <L>
agpl ; affero ; (gnu )?affero (<GPL>|gpl)
apache ; apache ; apache (software <L>|licence)
artistic ; artistic ; (perl )?artistic <L>(?= (or|and) (the )?(gnu|gpl) )
bsd ; bsd ; bsd (style |like )?<L>d?
cc-by ; commons ; creative commons (attribution|namensnennung|atribución|reconocimiento)
cddl ; development distribution ; common development and distribution <L>
cecill ; cecill ; cecill
cpal-1.0 ; common attribution ; common public attribution <L>
cpl-1.0 ; common public ; common public <L>
epl ; eclipse ; eclipse public <L>
etalab-2.0 ; ouverte ; licence ouverte
eupl ; european ; european union public <L>
free-art ; art ; free art <L>|licence art libre
gfdl ; gnu ; gnu (free documentation <L>|fdl)
gpl ; gnu ; gnu (general public licence|gpl|public <L>)
gpl ; gnu publique ; licence publique générale (de )?gnu
gpl ; gnu licencia ; licencia pública general (de )?gnu
hippocratic ; hippocratic ; hippocratic <L>
ipl-1.0 ; ibm ; ibm public <L>
isc ; isc ; isc <L>d?
lgpl ; lesser ; (gnu )?lesser (<GPL>|gpl)
lppl ; latex ; latex project public <L>
mit ; mit ; mit (licence|<L>d|style <L>)|licen(ce|cia) mit
mit ; expat ; expat <L>
mpl ; mozilla ; mozilla public <L>
ms-pl ; microsoft ; microsoft public <L>
ms-rl ; microsoft ; microsoft reciprocal <L>
ncsa ; ncsa ; (illinois )?ncsa open source <L>
odbl-1.0 ; database ; open database <L>
odc-by-1.0 ; commons ; open data commons attribution <L>
ofl ; font ; (sil )?open font <L>
ogl ; government ; open government <L>
openrail ; openrail ; (creativeml |bigscience |bigcode )?openrail
openssl ; openssl ; openssl <L>
opl ; publication ; open publication <L>
pddl-1.0 ; dedication ; public domain dedication and <L>
php ; php ; php <L>
postgresql ; postgresql ; postgresql <L>
psf-2.0 ; python ; python software foundation <L>
qpl-1.0 ; q public ; q public <L>
ruby ; ruby ; ruby <L>
sleepycat ; sleepycat ; sleepycat (public )?<L>
sspl-1.0 ; server side ; server side public <L>
unlicense ; unlicense ; the unlicense
upl-1.0 ; permissive ; universal permissive <L>
w3c ; w3c ; w3c (software (and document |notice and )?|document )<L>
wtfpl ; wtfpl ; wtfpl
zlib ; zlib ; zlib (libpng )?<L>
"""

# Notices that imply usage terms without naming a license.
_HINTS = """
all-rights-reserved ; reserved ; all rights reserved
all-rights-reserved ; vorbehalten ; alle rechte vorbehalten
all-rights-reserved ; droits ; tous droits r[ée]serv[ée]s
all-rights-reserved ; reservados ; todos los derechos reservados
all-rights-reserved ; riservati ; tutti i diritti (sono )?riservati
confidential ; confidential ; proprietary and confidential|confidential and proprietary
copyright ; copyright ; copyright (c |© ?)?(19|20)[0-9]{2}
creative-commons ; commons ; creative commons
creative-commons ; reserved some ; some rights reserved
no-redistribution ; redistribution ; redistribution is (strictly )?(prohibited|not permitted)
non-commercial ; only use ; for (personal (and |or )?)?<NC> use only
public-domain ; domain ; (in|into|to) the public domain
us-government-work ; government ; work of the (united states|u s) (federal )?government
"""

_BASE = "\n".join(
    f"{label} ; {phrase} ; {phrase}" for phrase, label in BASE_PHRASES.items()
)


class Rule(NamedTuple):
    """A license detection rule. `confidence` is how likely the license applies, given a match."""

    label: str
    keywords: list[str]
    pattern: str
    priority: int
    confidence: float
    is_base: bool = False


def _parse_rules(
    table: str, priority: int, confidence: float, is_base: bool = False
) -> list[Rule]:
    for macro, expansion in _PATTERN_MACROS.items():
        table = table.replace(macro, expansion)
    rows = (line.split(" ; ") for line in table.strip().splitlines())
    return [
        Rule(label, keywords.split(), pattern, priority, confidence, is_base)
        for label, keywords, pattern in rows
    ]


RULES = (
    *_parse_rules(_IDENTIFIERS, 5, 0.99),
    *_parse_rules(_LICENSE_PHRASES, 4, 0.95),
    *_parse_rules(_EXACT_NAMES, 3, 0.9),
    *_parse_rules(_BASE, 2, 0.75, is_base=True),
    *_parse_rules(_NAMES, 2, 0.75),
    *_parse_rules(_HINTS, 1, 0.4),
)

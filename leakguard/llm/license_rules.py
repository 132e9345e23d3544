"""Signature rules for licences, in the order they are tried.

A line holds a label, the rule's weight from 1 to 9 and a regular expression over the text's
lower-cased words joined by single spaces. The word in angle brackets is the rule's keyword: the
rule only runs on texts that hold it.
"""

RULES = r"""
apache-2.0      9  spdx license identifier <apache> 2 0
apache-1.1      9  spdx license identifier <apache> 1 1
apache-1.0      9  spdx license identifier <apache> 1 0
mit             9  spdx license identifier <mit>
mit-0           9  spdx license identifier <mit> 0
bsd-2-clause    9  spdx license identifier <bsd> 2 clause
bsd-3-clause    9  spdx license identifier <bsd> 3 clause
bsd-4-clause    9  spdx license identifier <bsd> 4 clause
0bsd            9  spdx license identifier <0bsd>
isc             9  spdx license identifier <isc>
gpl-2.0         9  spdx license identifier <gpl> 2 0( only| or later)?
gpl-3.0         9  spdx license identifier <gpl> 3 0( only| or later)?
lgpl-2.0        9  spdx license identifier <lgpl> 2 0( only| or later)?
lgpl-2.1        9  spdx license identifier <lgpl> 2 1( only| or later)?
lgpl-3.0        9  spdx license identifier <lgpl> 3 0( only| or later)?
agpl-3.0        9  spdx license identifier <agpl> 3 0( only| or later)?
mpl-1.1         9  spdx license identifier <mpl> 1 1
mpl-2.0         9  spdx license identifier <mpl> 2 0
epl-1.0         9  spdx license identifier <epl> 1 0
epl-2.0         9  spdx license identifier <epl> 2 0
cddl-1.0        9  spdx license identifier <cddl> 1 0
eupl-1.2        9  spdx license identifier <eupl> 1 2
bsl-1.0         9  spdx license identifier <bsl> 1 0
unlicense       9  spdx license identifier <unlicense>
wtfpl           9  spdx license identifier <wtfpl>
zlib            9  spdx license identifier <zlib>
artistic-2.0    9  spdx license identifier <artistic> 2 0
cc0-1.0         9  spdx license identifier <cc0> 1 0
cc-by-4.0       9  spdx license identifier <cc> by 4 0
cc-by-sa-4.0    9  spdx license identifier <cc> by sa 4 0
apache-2.0      8  (www )?<apache> org licenses license 2 0( txt| html)?
apache-1.1      8  (www )?<apache> org licenses license 1 1( txt)?
mit             8  opensource org licen[sc]es?( php)? <mit>( license)?( php)?
bsd-2-clause    8  opensource org licen[sc]es? <bsd> 2 clause
bsd-3-clause    8  opensource org licen[sc]es? <bsd> 3 clause
isc             8  opensource org licen[sc]es? <isc>
gpl-2.0         8  <gnu> org licenses( old licenses)? gpl 2 0( en)?( txt| html)?
gpl-3.0         8  <gnu> org licenses gpl 3 0( en)?( txt| html)?
lgpl-2.1        8  <gnu> org licenses( old licenses)? lgpl 2 1( en)?( txt| html)?
lgpl-3.0        8  <gnu> org licenses lgpl 3 0( en)?( txt| html)?
agpl-3.0        8  <gnu> org licenses agpl 3 0( en)?( txt| html)?
gfdl            8  <gnu> org licenses fdl( 1 [123])?( html| txt)?
mpl-2.0         8  <mozilla> org( en us)? mpl 2 0
mpl-1.1         8  <mozilla> org( en us)? mpl( mpl)? 1 1( html| txt)?
epl-2.0         8  <eclipse> org( org documents| legal) epl 2 0( html)?
epl-1.0         8  <eclipse> org legal epl v10( html)?
cc0-1.0         8  <creativecommons> org publicdomain zero 1 0
public-domain   8  <creativecommons> org publicdomain mark 1 0
cc-by           8  <creativecommons> org licenses by [1234] [05]
cc-by-sa        8  <creativecommons> org licenses by sa [1234] [05]
cc-by-nd        8  <creativecommons> org licenses by nd [1234] [05]
cc-by-nc        8  <creativecommons> org licenses by nc [1234] [05]
cc-by-nc-sa     8  <creativecommons> org licenses by nc sa [1234] [05]
cc-by-nc-nd     8  <creativecommons> org licenses by nc nd [1234] [05]
ofl-1.1         8  <scripts> sil org ofl
unlicense       8  <unlicense> org
wtfpl           8  <wtfpl> net
bsl-1.0         8  <boost> org license 1 0( txt)?
apache-2.0      7  licensed under( the)?( terms of)?( the)? <apache> licen[sc]e( version)? 2 0
apache-1.1      7  <apache> software licen[sc]e( version)? 1 1
apache-2.0      6  <apache>( software)? licen[sc]e( v| version)? ?2( 0)?
apache-2.0      5  <apache> 2( 0)? licen[sc]ed?
apache          3  <apache>( software)? licen[sc]e
mit             7  (licensed|released|available|distributed) under( the)?( terms of)?( the)? <mit> licen[sc]e
mit             7  permission is hereby granted free of charge to any person obtaining a copy of this <software>
mit             6  the software is provided as is without <warranty> of any kind express or implied
mit-x11         6  <x11> licen[sc]e
mit             5  <mit> licen[sc]ed?
expat           5  <expat> licen[sc]e
bsd-2-clause    7  <bsd> 2 clause( simplified)?( licen[sc]e)?
bsd-2-clause    7  (2|two) clause <bsd>( licen[sc]e)?
bsd-2-clause    6  simplified <bsd> licen[sc]e
bsd-3-clause    7  <bsd> 3 clause( new)?( licen[sc]e)?
bsd-3-clause    7  (3|three) clause <bsd>( licen[sc]e)?
bsd-3-clause    6  (new|modified|revised) <bsd> licen[sc]e
bsd-4-clause    7  (4|four) clause <bsd>( licen[sc]e)?
bsd-4-clause    6  (original|old) <bsd> licen[sc]e
bsd-4-clause    7  all <advertising> materials mentioning features or use of this software must display
bsd-3-clause    7  neither the name of( the)?( \S+){1,12} nor the names of its <contributors> may be used to endorse
bsd             6  <redistribution> and use in source and binary forms with or without modification are permitted
bsd             6  <redistributions> of source code must retain the above copyright notice
bsd             6  <redistributions> in binary form must reproduce the above copyright notice
0bsd            6  zero clause <bsd>( licen[sc]e)?
bsd             4  <bsd>( style| type)? licen[sc]ed?
isc             6  <isc> licen[sc]e
isc             6  permission to use copy modify and or distribute this <software> for any purpose with or without fee
agpl-3.0        7  gnu <affero> general public license( as published by the free software foundation)?( either)? v(ersion)? ?3( 0)?
agpl            6  gnu <affero> general public license
agpl-3.0        5  <agpl>( v| version)? ?3( 0)?( only| or later)?
agpl            4  <agpl> licen[sc]ed?
agpl-3.0        5  <agplv3>
lgpl-2.1        7  gnu <lesser> general public license( as published by the free software foundation)?( either)? v(ersion)? 2 1
lgpl-3.0        7  gnu <lesser> general public license( as published by the free software foundation)?( either)? v(ersion)? 3( 0)?
lgpl-2.0        7  gnu <library> general public license( as published by the free software foundation)?( either)?( version 2( 0)?)?
lgpl            6  (gnu )?<lesser> general public license
lgpl            5  <lgpl>( v| version)? ?[23]( [01])?( only| or later)?
lgpl            5  <lgplv[23]>
lgpl            4  <lgpl> licen[sc]ed?
gpl-3.0         7  gnu <general> public license( as published by the free software foundation)?( either)? version 3( 0)?
gpl-2.0         7  gnu <general> public license( as published by the free software foundation)?( either)? version 2( 0)?
gpl-1.0         7  gnu <general> public license( as published by the free software foundation)?( either)? version 1( 0)?
gpl             6  gnu <general> public license
gpl             6  gnu <gpl>( licen[sc]e)?
gpl-3.0         5  <gpl>( v| version)? ?3( 0)?( only| or later)?
gpl-2.0         5  <gpl>( v| version)? ?2( 0)?( only| or later)?
gpl-3.0         5  <gplv3>
gpl-2.0         5  <gplv2>
gpl             4  <gpl> licen[sc]ed?
gfdl-1.3        7  gnu free <documentation> license version 1 3
gfdl-1.2        7  gnu free <documentation> license version 1 2
gfdl            6  gnu free <documentation> license
gfdl            5  <gfdl>( version)?( 1 [123])?
mpl-2.0         7  <mozilla> public license( v| version)? ?2( 0)?
mpl-1.1         7  <mozilla> public license( v| version)? ?1 1
mpl-1.0         7  <mozilla> public license( v| version)? ?1 0
mpl             5  <mozilla> public license
mpl-2.0         5  <mpl>( v| version)? ?2( 0)?
npl-1.1         6  <netscape> public license( version 1 [01])?
epl-2.0         7  <eclipse> public license( v| version)? ?2( 0)?
epl-1.0         7  <eclipse> public license( v| version)? ?1( 0)?
epl             5  <eclipse> public license
edl-1.0         6  <eclipse> distribution license( v| version)?( 1 0)?
cddl-1.1        7  common <development> and distribution license( cddl)?( version)? 1 1
cddl-1.0        7  common <development> and distribution license( cddl)?( version)? 1 0
cddl            6  common <development> and distribution license
cddl            5  <cddl>( version)?( 1 [01])?( licen[sc]e)?
cpl-1.0         6  common <public> license( version)? 1 0
ipl-1.0         6  <ibm> public license( version)?( 1 0)?
eupl-1.2        7  <european> union public licen[cs]e( v| version)? ?1 2
eupl-1.1        7  <european> union public licen[cs]e( v| version)? ?1 1
eupl            6  <european> union public licen[cs]e
eupl            5  <eupl>( v)?( 1 [012])?
cecill-2.1      6  <cecill> 2 1
cecill-b        6  <cecill> b( licen[cs]e)?
cecill-c        6  <cecill> c( licen[cs]e)?
cecill          5  <cecill>( free software)?( license agreement)?
bsl-1.0         7  <boost> software license( version)? 1 0
bsl             5  <boost> software license
busl-1.1        7  business <source> license( version)? 1 1
busl            6  business <source> license
elastic-2.0     7  <elastic> license( v| version)? ?2( 0)?
elastic         5  <elastic> license
sspl-1.0        7  server side <public> license( v| version)?( 1)?
sspl            5  <sspl>( v1)?
commons-clause  6  <commons> clause license condition( v1 0)?
polyform        6  <polyform> (noncommercial|small business|shield|strict|perimeter)( license)?( 1 0 0)?
zlib            6  <zlib>( libpng)? licen[sc]e
zlib            7  this <software> is provided as is without any express or implied warranty in no event will the authors
libpng          5  <libpng> licen[sc]e
openssl         6  <openssl> licen[sc]e
openssl         6  this product includes software developed by the <openssl> project
ssleay          6  <ssleay> licen[sc]e
curl            6  <curl> licen[sc]e
python-2.0      6  <python> software foundation license( version)?( 2)?
psf             5  <psf> licen[sc]e( agreement)?
php-3.01        6  <php> license( version)? 3 01
php             5  <php> licen[sc]e
ruby            5  <ruby> licen[sc]e
perl            6  under the same terms as <perl>( itself)?
artistic-2.0    7  <artistic> license( version)? 2 0
artistic-1.0    7  <artistic> license( version)? 1 0
artistic        5  <artistic> licen[sc]e
postgresql      6  <postgresql> licen[sc]e
vim             5  <vim> licen[sc]e
tcl             5  <tcl>( tk)? licen[sc]e
w3c             6  <w3c>( software)?( notice and)?( document)? licen[sc]e
unicode         6  <unicode> (inc )?license agreement
icu             5  <icu> licen[sc]e
ncsa            6  (university of )?illinois( ncsa)? <open> source license
ncsa            5  <ncsa> licen[sc]e
afl-3.0         7  <academic> free license( v| version)? ?3( 0)?
afl             5  <academic> free license
osl-3.0         7  open software <license> ?v? ?3( 0)
ms-pl           6  <microsoft> public license( ms pl)?
ms-rl           6  <microsoft> reciprocal license( ms rl)?
ecl-2.0         6  <educational> community license( version)?( 2 0)?
upl-1.0         6  <universal> permissive license( v| version)?( 1 0)?
mulan-2.0       6  <mulan> (psl|permissive software license)( v| version)?( ?2)?
ofl-1.1         7  sil open <font> license( version)? 1 1
ofl             6  (sil )?open <font> license
bitstream-vera  5  <bitstream> vera( fonts?)?( copyright)?
beerware        6  the <beer> ware license( revision 42)?
wtfpl           6  do what the <fuck> you want to public license
unlicense       7  this is free and <unencumbered> software released into the public domain
unlicense       5  the <unlicense>
blueoak-1.0     6  <blue> oak model license( 1 0 0)?
hippocratic     6  <hippocratic> license( [123] [0-9])?
openrail        6  <openrail>( m)?( licen[sc]e)?
bigscience      6  <bigscience> (rail|openrail m?) ?licen[sc]e( v1 0)?
llama           6  <llama> ?[234]?( [0-9])? community license( agreement)?
cc0-1.0         7  <cc0>( 1 0)?( universal)?( public domain dedication)?
cc-by-nc-nd     7  <cc> by nc nd( [1234] [05])?
cc-by-nc-sa     7  <cc> by nc sa( [1234] [05])?
cc-by-nc        6  <cc> by nc( [1234] [05])?
cc-by-nd        6  <cc> by nd( [1234] [05])?
cc-by-sa        6  <cc> by sa( [1234] [05])?
cc-by-4.0       6  <cc> by 4 0
cc-by-3.0       6  <cc> by 3 0
cc-by-nc-nd     7  <creative> commons attribution non ?commercial no ?deriv(atives|s)( works)?
cc-by-nc-sa     7  <creative> commons attribution non ?commercial share ?alike
cc-by-nc        6  <creative> commons attribution non ?commercial
cc-by-nd        6  <creative> commons attribution no ?deriv(atives|s)
cc-by-sa        6  <creative> commons attribution share ?alike
cc-by           5  <creative> commons attribution
creative-commons 3 <creative> commons( licen[sc]ed?)?
odbl-1.0        7  open <database> licen[sc]e( odbl)?( v1 0| 1 0)?
odc-by          7  open data <commons> attribution license( v1 0)?
pddl            7  public <domain> dedication and license
ogl-3.0         6  open <government> licen[cs]e( v| version)? ?3( 0)?
ogl             5  open <government> licen[cs]e
etalab-2.0      6  licence ouverte <etalab>( 2 0)?
cdla-permissive 6  <community> data license agreement permissive( version)?( [12] 0)?
cdla-sharing    6  <community> data license agreement sharing( version)?( 1 0)?
public-domain   5  (released|dedicated|placed) (in|into|to) the public <domain>
public-domain   3  public <domain>
proprietary     6  <proprietary> and confidential
proprietary     5  <unauthorized> (copying|use|distribution|reproduction)( \S+){0,8} (is )?(strictly )?prohibited
proprietary     5  may not be <reproduced>( \S+){0,8} without( the)?( prior)?( written)? permission
commercial      4  <commercial> licen[sc]e
copyright       3  <copyright>( c)?( 19| 20)[0-9][0-9]
copyright       2  c <copyright>
patent-grant    4  <patent> (license|grant)
see-license     2  see( the)? <license>( file)?( for)?( more)?( details| information)?
"""

#: Phrases reported wherever they stand, whatever other rule covers them.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

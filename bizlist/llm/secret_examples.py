"""Labelled findings to train the secret filter with.

No string here is a real credential.  Each form is a line of text as it occurs
in code, settings, logs or prose, with places for made-up strings: those in
``SECRET_FORMS`` stand for credentials, those in ``HARMLESS_FORMS`` don't.
"""

from __future__ import annotations

import random
import re
import string

WORDS = (
    "able about above access account across action active address admin after again agent allow alpha always amount answer archive area "
    "article asset audio author average back balance base batch before begin below better between block board body border branch bridge "
    "browser buffer build bundle button cache call camera cancel card career center chain change channel chapter check child choice city "
    "class clean client close cloud code collection color column comment common company component config connect content control copy "
    "count country course cover create current customer daily data date default delete demo depth design detail device digital direct "
    "display document domain double down draft drive dummy early edge edit element email empty enable engine enter error event example "
    "export extra factor fake family feature field figure file filter final first folder follow font format forward found frame function "
    "future general global good graph group guide handle header health height help hidden history home host image import index info "
    "input insert item journal label language large last layer layout level library light limit line link list local long main manager"
).split()
"""Common English words, as names, paths and placeholders are made of them."""

SECRET_FORMS = (
    'token = "{hex40}"', "api_key={key32}", '"client_secret": "{letters28}",', "Authorization: Bearer {dotted}", "password: {key14}",
    "export SECRET_ACCESS_KEY={base40}", 'access_key_id = "{upper20}"', "the new api token is {hex32} for now", "curl -H 'X-Api-Key: {key24}'",
    'auth_token: "{key40}"', "secret {key32}", '{{"user":"ann","password":"{key16}"}}', "db_passwd='{key20}'", "private_key = {base64}",
    "bearer {hex40}", 'credentials("{upper20}", "{base40}")', "login with key {key32} please", "session_secret={hex64}", "{prose} token={hex40} {prose}",
)
HARMLESS_FORMS = (
    "{prose} {digits16} {prose}", "order number {digits14}", "card {digits16} expires soon", "call {digits12} today", "{prose} {address} {prose}",
    "see {word}-{word}-{word}-{number} there", "import {word}.{word}.{word}.{word}2", "{word}_{word}_{word}_{number} = 5", "https://{word}.example.com/{word}/{word}/{number}",
    "mail {word}.{number}@{word}.example.com", "{prose} {syllables} {prose}", "{prose} {syllables}", "commit {hex40}", "sha256: {hex64}", "md5 {hex32} {word}.zip",
    "version {number}.{number}.{number}-{word}-{word}", 'api_key = "your-{word}-key-goes-here-{number}"', "token = example_{word}_token_{number}", "password=dummy-{word}-{word}-1",
    "id {uuid} {prose}", "request {uuid} took 5 ms", "class {camel}{number} extends {camel}", "secret_{word}_{word}_{word}2 is a name", "{prose} {syllables}. {syllables}",
)

_SYLLABLES = "an be chi de en er est ge hat in ion keit le lich ment on ou que re sch st the ti tion ung ver vi zu".split()
_LETTERS = {
    "hex": "0123456789abcdef", "key": string.ascii_letters + string.digits, "base": string.ascii_letters + string.digits + "+/", "upper": string.ascii_uppercase + string.digits,
    "letters": string.ascii_letters, "digits": string.digits,
}


def _fill(kind: str, pick: random.Random) -> str:
    join = lambda n, parts, by="": by.join(pick.choices(parts, k=n))
    letters, size = re.fullmatch(r"([a-z]+)(\d*)", kind).groups()
    if size:
        return join(int(size), _LETTERS[letters])
    return {
        "word": lambda: pick.choice(WORDS),
        "number": lambda: str(pick.randint(0, 9999)),
        "prose": lambda: join(3, WORDS, " "),
        "camel": lambda: "".join(w.title() for w in pick.choices(WORDS, k=3)),
        "syllables": lambda: join(pick.randint(6, 10), _SYLLABLES),
        "address": lambda: ".".join(str(pick.randint(100, 255)) for _ in range(4)),
        "uuid": lambda: "-".join(join(n, _LETTERS["hex"]) for n in (8, 4, 4, 4, 12)),
        "dotted": lambda: ".".join(join(n, _LETTERS["key"]) for n in (24, 40, 30)),
    }[letters]()


def labelled_lines(each: int = 40, seed: int = 7) -> list[tuple[str, bool]]:
    """``each`` lines of every form, and whether their strings are secrets."""
    pick = random.Random(seed)
    lines = []
    for forms, secret in ((SECRET_FORMS, True), (HARMLESS_FORMS, False)):
        for form in forms * each:
            filled = re.sub(r"\{([a-z]+\d*)\}", lambda m: _fill(m.group(1), pick), form.replace("{{", "{").replace("}}", "}"))
            lines.append((filled, secret))
    return lines

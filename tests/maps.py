"""Builders for test maps. All names and places are fictional, and invalid data is intentional."""

import math
import random
from datetime import UTC, datetime, timedelta

DEFAULT_TIMESTAMP = "2016-01-01T00:00:00Z"

# Degrees of latitude per metre.
DEGREES_PER_METRE = 1 / 111_194.92664455873

STREET_TOKENS = (
    *(
        "1st",
        "2nd",
        "3RD",
        "4th",
        "road",
        "Road",
        "ROAD",
        "rd",
        "Rd.",
        r"rd\.",
        "main",
        "Main",
    ),
    *(
        "mn",
        "MN.",
        "cross",
        "Cross",
        "cros",
        "crs",
        "Crs.",
        "Broadway",
        "Gymnasium",
        "Layout,",
    ),
    *("o'neil", '"x"', "a_b", "ರಸ್ತೆ", "é", "\u00a0", "\n", "\t"),
)

_KEYS = (
    *(
        "amenity",
        "name",
        "highway",
        "addr:street",
        "addr:street",
        "addr:street",
        "created_by",
    ),
    *(
        "name:kn",
        "name:KN",
        "addr:street:kn",
        "source:known",
        "disused:Amenity",
        "amenity:type",
    ),
    *(":x", "x:", " a : b ", "bad key", "a.b", "ame'nity", "höhe", "lower\n", ""),
)
_USERS = (
    "asha",
    "Asha",
    " ravi ",
    "o'neil",
    "oneil",
    "",
    "mei\u00a0",
    "\uffee",
    "\U0001f333",
)
_EDGE_CASE_TIMESTAMPS = (
    *(
        "",
        "2016-02-30T10:00:00Z",
        "2016-02-29T23:59:59Z",
        "2015-02-29T00:00:00Z",
        "2016-03-01",
    ),
    *(
        "2016-03-01T24:00:00Z",
        "2016-03-01T10:00:60Z",
        " 2016-03-01T10:00:00Z",
        f"{DEFAULT_TIMESTAMP}\n",
    ),
    *(
        "2016-3-1T10:00:00Z",
        "2016-03-13T02:30:00Z",
        "1582-10-10T00:00:00Z",
        "9999-12-31T23:59:59Z",
    ),
    *("1969-12-31T23:59:59Z", "\uff12016-03-01T10:00:00Z"),
)
_EDGE_CASE_INTEGERS = (
    *(None, "", " 7 ", "+7", "007", "-3", "7.0", "n7", "1e3", "7 7", "\x0b7\x0c"),
    *("\u00a07", "\u096d"),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "+",
        "1_0",
        "\x017",
    ),
)
_EDGE_CASE_DECIMALS = (
    None,
    "",
    "10,5",
    "10.5d",
    "NaN",
    "inf",
    " 1e1 ",
    "+.5",
    "5.",
    ".",
    "1e",
    "0x1p3",
)
_TAGS = {
    ("regular", "amenity"): (
        "restaurant",
        "cafe",
        "fast_food",
        "bank",
        "Bank",
        "atm",
        "",
    ),
    ("regular", "name"): (
        "Hill Road",
        "hill road",
        " HILL ROAD\t",
        "Oak Bank",
        " ",
        "É",
        "é",
    ),
    ("regular", "highway"): ("residential", "service", "road", ""),
    ("addr", "street"): (
        "hill road",
        "Hill Road",
        "Hill Roads",
        "hill road ",
        "é",
        "ab",
        "aaaa",
    ),
}
_RARE_TAGS = {
    ("regular", "cuisine"): ("thai", "Thai; pizza;;THAI ", ";", "É;é", "pizza"),
    ("regular", "name:kn"): ("ರಸ್ತೆ", ""),
    ("regular", "operator"): (
        "Oak BANK",
        "Ban\u212a",
        "\uffee bank",
        "\U0001f333 bank",
    ),
    ("regular", "building"): ("yes",),
    ("regular", "note"): (
        "a\r\nb",
        "\r",
        ' "q", \\',
        "NULL",
        "007",
        "<&>",
        "x\x00\x1f\uffff",
        "#",
    ),
    ("addr", "name"): ("riverbank", "cafe"),
    ("disused", "AMENITY"): ("cafe",),
    ("old", "name:KN"): ("x",),
    ("old", "cuisine"): ("thai",),
    ("regular", "addr:name"): ("cafe",),
    ("", ""): ("",),
}


def node(
    id,
    lat=10.0,
    lon=20.0,
    user="asha",
    uid=1,
    version="1",
    changeset=1,
    timestamp=DEFAULT_TIMESTAMP,
):
    return id, lat, lon, user, uid, version, changeset, timestamp


def make_way(
    id, user="asha", uid=1, version="1", changeset=1, timestamp=DEFAULT_TIMESTAMP
):
    return id, user, uid, version, changeset, timestamp


def tags(id, **values):
    return [(id, key, value, "regular") for key, value in values.items()]


def path(id, *node_ids):
    return [(id, node_id, position) for position, node_id in enumerate(node_ids)]


def make_delivery(seq, kind="node", id="1", **fields):
    """Build a delivery from valid defaults and `fields` overrides. Tags and members are tuples."""
    defaults = {
        "user": "asha",
        "uid": "1",
        "version": "1",
        "changeset": "1",
        "timestamp": DEFAULT_TIMESTAMP,
    }
    position = {"lat": "10", "lon": "20"} if kind == "node" else {}
    ingest_metadata = {"received_at": datetime(2016, 1, 1, tzinfo=UTC)}
    return (
        {"seq": seq, "kind": kind, "id": id}
        | defaults
        | position
        | ingest_metadata
        | fields
    )


def random_street_name(rng: random.Random) -> str:
    tokens = rng.choices(STREET_TOKENS, k=rng.randint(0, 5))
    return "".join(token + rng.choice(("", " ", " ", " ")) for token in tokens)


def generate_dirty_map(seed: int) -> dict[str, list]:
    """Generate rows for all tables, using low-cardinality values to force ties and collisions."""
    rng = random.Random(seed)
    node_ids = [*range(-3, 400), 2**40]
    way_ids = [*range(-1, 120), 2**41]
    nodes = [
        (id, *_random_position(rng), *_random_edit_metadata(rng))
        for id in node_ids
        if rng.random() < 0.95
    ]
    nodes += [
        (id, *rng.choice(nodes)[1:]) for id in (*range(-20, -10), *range(500, 530))
    ]
    way_nodes = []
    for id in way_ids:
        start = rng.randrange(len(node_ids))
        node_refs = rng.choices(node_ids[start : start + 12], k=rng.randint(0, 7))
        node_refs += node_refs[: rng.random() < 0.2]
        for position, node_id in enumerate(node_refs):
            offset = (
                rng.choice((-1, 1, 2**31 - 1 - position)) if rng.random() < 0.05 else 0
            )
            way_nodes += [(id, node_id, position + offset)] * rng.choice((1, 1, 1, 2))
    aliases = [
        (id, "name", f"Old Lane {n}", "regular")
        for id in way_ids[::6]
        for n in range(20)
    ]
    return {
        "node": nodes,
        "node_tags": _random_tag_rows(rng, node_ids),
        "way": [
            (id, *_random_edit_metadata(rng)) for id in way_ids if rng.random() < 0.9
        ],
        "way_nodes": rng.sample(way_nodes, len(way_nodes)),
        "way_tags": _random_tag_rows(rng, way_ids) + aliases,
        "raw_elements": [
            _random_dirty_delivery(rng, seq) for seq in rng.sample(range(-9, 900), 700)
        ],
        "raw_changes": [
            _random_dirty_delivery(rng, seq)
            | {"deleted": rng.choice((True, True, False, None))}
            for seq in rng.sample(range(-9, 900), 500)
        ],
    }


def _random_position(rng: random.Random) -> tuple[float, float]:
    if rng.random() < 0.1:
        edge_cases = (
            (0.0, 0.0),
            (-0.0, 0.0),
            (91.0, 20.0),
            (10.0, 1e12),
            (math.nan, 1.0),
            (90.0, 7.0),
        )
        return rng.choice(edge_cases)
    lat_offset, lon_offset = (
        rng.randint(-40, 40) * 7.3 * DEGREES_PER_METRE for _ in "ne"
    )
    across_date_line = (-30 + lat_offset, (lon_offset + 360) % 360 - 180)
    around_pole = (90 - abs(lat_offset) / 3, rng.uniform(-180, 180))
    in_town = (10 + lat_offset + rng.random() * DEGREES_PER_METRE, 20 + lon_offset)
    return rng.choice(
        (in_town, in_town, in_town, in_town, across_date_line, around_pole)
    )


def _random_timestamp(rng: random.Random) -> str:
    if rng.random() < 0.2:
        return rng.choice(_EDGE_CASE_TIMESTAMPS)
    offset = timedelta(
        days=rng.choice((0, 0, 0, 31, 400)), seconds=900 * rng.randrange(40)
    )
    timestamp = datetime(2016, 1, 1) + offset + timedelta(seconds=rng.random() < 0.3)
    return f"{timestamp.isoformat()}Z"


def _random_edit_metadata(rng: random.Random) -> tuple:
    uid = rng.randrange(30)
    user = rng.choice(_USERS) if uid < 10 else f"mapper {uid}"
    version = rng.choice(("1", "2", "9", "10", " 3", "v2", ""))
    return user, uid, version, rng.randrange(150), _random_timestamp(rng)


def _random_tag_rows(rng: random.Random, ids: list[int]) -> list[tuple]:
    return [
        (id, key, rng.choice(values), tag_type)
        for id in ids
        for choices, counts in (
            (_TAGS, (0, 1, 1, 2)),
            (_RARE_TAGS, (0, 0, 0, 0, 0, 0, 1, 2)),
        )
        for (tag_type, key), values in choices.items()
        for _ in range(rng.choice(counts))
    ]


def _random_dirty_delivery(rng: random.Random, seq: int) -> dict:
    def maybe_corrupt(value, edge_cases=(None,)):
        return rng.choice(edge_cases) if rng.random() < 0.05 else value

    def random_int_string(upper_bound: int) -> str | None:
        return maybe_corrupt(str(rng.randrange(upper_bound)), _EDGE_CASE_INTEGERS)

    def random_list(make_item) -> list | None:
        return maybe_corrupt(
            [maybe_corrupt(make_item()) for _ in range(rng.randrange(5))]
        )

    kinds = ("node", "node", "node", "way", "way", "relation", "relation", "Node")
    return make_delivery(
        seq,
        rng.choice(kinds),
        random_int_string(60),
        lat=maybe_corrupt("10.5", _EDGE_CASE_DECIMALS),
        lon=maybe_corrupt("-200", _EDGE_CASE_DECIMALS),
        user=maybe_corrupt(rng.choice(_USERS)),
        uid=random_int_string(12),
        version=random_int_string(12),
        changeset=random_int_string(50),
        timestamp=maybe_corrupt(_random_timestamp(rng)),
        received_at=datetime(2016, 1, 1, 5, 0, 0, rng.choice((0, 1)), UTC),
        tags=random_list(
            lambda: (
                maybe_corrupt(rng.choice(_KEYS)),
                maybe_corrupt(random_street_name(rng)),
            )
        ),
        nds=random_list(lambda: random_int_string(400)),
        members=random_list(
            lambda: (
                maybe_corrupt(rng.choice(kinds)),
                random_int_string(70),
                maybe_corrupt("role"),
            )
        ),
    )

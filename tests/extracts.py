"""Sample input files, and a reference XML parser to check the parallel reader against.

All content is synthetic, and the malformed data is intentional.
"""

from xml.etree import ElementTree

from wayfold.schemas import TABLES

TINY_EXTRACT = """<?xml version="1.0" encoding="UTF-8"?>
<osm version="0.6">
 <bounds minlat="12.7" minlon="77.3" maxlat="13.2" maxlon="77.9"/>
 <node id="1" lat="12.9791" lon="77.5916" user="asha" uid="10" version="2" changeset="100"
       timestamp="2016-01-01T00:00:00Z"/>
 <node id="2" lat="12.98" lon="77.6" user=" ravi " uid="11" version="1" changeset="101"
       timestamp="2016-01-02T00:00:00Z">
  <tag k="amenity" v="bank"/>
  <tag k="name" v="People's BANK"/>
  <tag k="operator" v="Peoples BANK"/>
  <tag k="name:kn" v="ಬ್ಯಾಂಕ್"/>
 </node>
 <node id="3" lat="12.99" lon="77.61" user="asha" uid="10" version="1" changeset="100"
       timestamp="2016-01-03T00:00:00Z">
  <tag k="amenity" v="fast_food"/>
  <tag k="cuisine" v="indian;chinese"/>
  <tag k="addr:street" v="9th Main, Hill Layout"/>
 </node>
 <node id="5000000000" lat="13.0" lon="77.62" user="o'neil" uid="12" version="3" changeset="102"
       timestamp="2016-01-04T00:00:00Z">
  <tag k="disused:amenity" v="cafe"/>
  <tag k="cuisine" v="coffee_shop"/>
  <tag k="note" v=""/>
  <tag k="bad key" v="a &amp; &quot;b&quot;, c&#13;&#10;d"/>
 </node>
 <way id="1" user="asha" uid="10" version="1" changeset="103" timestamp="2016-02-01T00:00:00Z">
  <nd ref="1"/><nd ref="2"/><tag k="name" v="Hosur Rd"/><nd ref="3"/><nd ref="1"/>
  <tag k="addr:street:kn" v="ರಸ್ತೆ"/>
 </way>
 <way id="2" user="mei" uid="13" version="1" changeset="104" timestamp="2016-02-02T00:00:00Z">
  <nd ref="2"/><nd ref="99"/><tag k="highway" v="road"/><tag k="ref" v="007"/>
 </way>
 <relation id="7" user="zed" uid="14" version="1" changeset="105" timestamp="2016-03-01T00:00:00Z">
  <member type="way" ref="1" role="outer"/><tag k="type" v="multipolygon"/>
 </relation>
</osm>
"""


def build_element_xml(
    kind: str, element_id: str | None, children: str = "", **overrides: str | None
) -> str:
    """Build an element with valid default attributes and any `overrides`. None omits an attribute."""
    attributes = {
        "id": element_id,
        "lat": "1",
        "lon": "2",
        "user": "asha",
        "uid": "3",
        "version": "1",
    }
    attributes |= {"changeset": "4", "timestamp": "t"} | overrides
    attributes_xml = " ".join(
        f'{name}="{value}"' for name, value in attributes.items() if value is not None
    )
    return f"<{kind} {attributes_xml}>{children}</{kind}>"


def build_extract_xml(*elements: str) -> str:
    return f"<osm>{''.join(elements)}</osm>"


FAKE_ELEMENTS_XML = '<node id="no"/>\n<way id="no"><nd ref="1"/></way>' * 4
SAMPLE_NODES = [
    build_element_xml("node", str(node_id), '<tag k="a" v="é"/>')
    for node_id in range(12)
]

# Valid but unusual files come first. Entries from the empty string onward are malformed.
EDGE_CASE_EXTRACTS = [
    TINY_EXTRACT,
    TINY_EXTRACT.replace("\n", ""),
    TINY_EXTRACT.replace("\n", "\r\n"),
    "\N{BYTE ORDER MARK}" + TINY_EXTRACT,
    f"<!-- {FAKE_ELEMENTS_XML} --><osm>{SAMPLE_NODES[0]}<!-- {FAKE_ELEMENTS_XML} -->{SAMPLE_NODES[1]}</osm><!-- {FAKE_ELEMENTS_XML} -->",
    build_extract_xml(
        SAMPLE_NODES[0],
        f"<note><![CDATA[{FAKE_ELEMENTS_XML}</osm>]]></note>",
        f"<?hint {FAKE_ELEMENTS_XML}?>",
        *SAMPLE_NODES,
    ),
    build_extract_xml(
        SAMPLE_NODES[0], f"<create>{''.join(SAMPLE_NODES)}</create>", *SAMPLE_NODES
    ),
    "<osm><nodes/><node\nid='a>b' x='1'><nd/><tag k=''/><x><tag k='deep'/></x></node><way/></osm>",
    f'<?xml version="1.0" encoding="ISO-8859-1"?>{build_extract_xml(*SAMPLE_NODES)}'.encode(
        "latin-1"
    ),
    build_extract_xml(*SAMPLE_NODES).encode("utf-16"),
    '<!DOCTYPE osm [<!ENTITY who "asha">]>'
    + build_extract_xml(*SAMPLE_NODES, '<node user="&who;"/>'),
    "<osm/>",
    SAMPLE_NODES[0],
    "",
    TINY_EXTRACT.removesuffix("</osm>\n"),
    TINY_EXTRACT[:700],
    TINY_EXTRACT + SAMPLE_NODES[0],
    build_extract_xml(*SAMPLE_NODES) * 2,
    build_extract_xml(*SAMPLE_NODES, '<node id="1" id="2"/>', *SAMPLE_NODES),
    build_extract_xml(*SAMPLE_NODES, '<node user="&unknown;"/>', *SAMPLE_NODES),
    build_extract_xml(*SAMPLE_NODES, "<way>", *SAMPLE_NODES),
    build_extract_xml(*SAMPLE_NODES, "<!--", *SAMPLE_NODES),
    build_extract_xml(*SAMPLE_NODES).encode("latin-1"),
    '<?xml version="1.0" encoding="no-such"?>' + build_extract_xml(*SAMPLE_NODES),
]

TAG_XML = '<tag k="copy" v="2nd main rd"/>'

# A valid tile, a truncated one, one with invalid elements, and two more that are accepted.
TILES = {
    "tile_1.osm": TINY_EXTRACT,
    "tile_2.osm": TINY_EXTRACT[:900],
    "tile_3.osm": build_extract_xml(
        build_element_xml("node", "8"),
        build_element_xml("way", " 9", '<nd ref="x"/>', uid=None),
        build_element_xml("node", None),
    ),
    "tile_4.osm": build_extract_xml(build_element_xml("relation", None)),
    "tile_10.osm": build_extract_xml(
        build_element_xml("node", "+1", TAG_XML, version="10", user="first"),
        build_element_xml("node", "1", TAG_XML * 2, version="10", user="second"),
    ),
}

NODE_HEADER = "id,lat,lon,user,uid,version,changeset,timestamp\r\n"

# Exports with invalid numbers, duplicate keys, an incorrect header and an unrelated file.
EXPORTS = {
    "export_1/node.csv": NODE_HEADER
    + "1,north,2,broken,3,1,4,t\r\n"
    + '1,1.5,2,"o\'neil, ""jr""",3,007,4,\r\n\r\n'
    + "1,9,9,later,3,1,4,t\r\n",
    "export_1/node_tags.csv": "type,value,key,id\nt, v ,k,'1'\nt, v ,k,1\nt,,k,99\nt,v,k\n",
    "export_1/way.csv": "id,user,uid,version,changeset,timestamp\n1,mei,3,1,4,t\n",
    "export_1/way_nodes.csv": "id,node_id,position\n1,1,0\n1,,1\n1,2,2147483648\n",
    "export_1/way_tags.csv": "id,key,wrong,type\n1,k,v,t\n",
    "export_2/node.csv": NODE_HEADER + "+1,9,9,last,3,1,4,t\r\n2,1,2,ravi,3,1,4,t\r\n",
    "export_2/way_tags.csv": "id,key,value,type\n1,k,v,t\n",
    "export_2/readme.txt": "hello",
}


def parse_whole(body: str | bytes) -> list[dict] | None:
    """Return a file's elements in document order, or None if it is malformed."""
    try:
        root = ElementTree.fromstring(body.encode() if isinstance(body, str) else body)
    except (ElementTree.ParseError, LookupError):
        return None
    return [
        {"kind": element.tag}
        | {name: element.get(name) for name in TABLES["node"].names}
        | {
            "tags": [(tag.get("k"), tag.get("v")) for tag in element.findall("tag")],
            "nds": [nd.get("ref") for nd in element.findall("nd")],
            "members": [
                (member.get("type"), member.get("ref"), member.get("role"))
                for member in element.findall("member")
            ],
        }
        for element in root.iter()
        if element.tag in ("node", "way", "relation")
    ]

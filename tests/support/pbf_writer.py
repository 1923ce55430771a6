"""A minimal OSM PBF writer for round-trip tests."""

import zlib
from itertools import pairwise


def varint(value):
    value &= 2**64 - 1
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + varint(value >> 7)
    )


def zigzag(value):
    return value << 1 ^ value >> 63


def number(field, value):
    return varint(field << 3) + varint(value)


def encode_bytes_field(field, data):
    return varint(field << 3 | 2) + varint(len(data)) + data


def packed(field, values):
    data = b"".join(map(varint, values))
    return encode_bytes_field(field, data) if data else b""


def encode_delta_field(field, values):
    return packed(field, (zigzag(b - a) for a, b in pairwise([0, *values])))


def encode_file_block(block_type, data, compress=True):
    blob = (
        number(2, len(data)) + encode_bytes_field(3, zlib.compress(data))
        if compress
        else encode_bytes_field(1, data)
    )
    header = encode_bytes_field(1, block_type.encode()) + number(3, len(blob))
    return len(header).to_bytes(4) + header + blob


def encode_header_block(replication_timestamp=None):
    timestamp_field = (
        b"" if replication_timestamp is None else number(32, replication_timestamp)
    )
    return encode_file_block(
        "OSMHeader", encode_bytes_field(4, b"OsmSchema-V0.6") + timestamp_field
    )


def encode_data_block(
    elements, dense=True, compress=True, granularity=100, offsets=(0, 0), time_unit=1000
):
    """Encode ``node``, ``way`` and ``relation`` dicts, with any metadata, as one OSMData block."""
    string_table = {"": 0}

    def intern_string(text):
        return string_table.setdefault(text, len(string_table))

    def scale_coordinate(e, axis):
        return (round(e[axis] * 1e9) - offsets[axis == "lat"]) // granularity

    def scale_timestamp(e):
        return e["edited"] * 1000 // time_unit

    def encode_tags_and_info(e):
        info = (
            encode_bytes_field(
                4, number(1, e["version"]) + number(2, scale_timestamp(e))
            )
            if "version" in e
            else b""
        )
        return (
            packed(2, map(intern_string, e["tags"]))
            + packed(3, map(intern_string, e["tags"].values()))
            + info
        )

    def encode_node(e):
        position = number(8, zigzag(scale_coordinate(e, "lat"))) + number(
            9, zigzag(scale_coordinate(e, "lon"))
        )
        return encode_bytes_field(
            1, number(1, zigzag(e["node_id"])) + encode_tags_and_info(e) + position
        )

    def encode_dense_nodes(nodes):
        data = encode_delta_field(1, [e["node_id"] for e in nodes])
        if "version" in nodes[0]:
            data += encode_bytes_field(
                5,
                packed(1, [e["version"] for e in nodes])
                + encode_delta_field(2, map(scale_timestamp, nodes)),
            )
        data += encode_delta_field(
            8, [scale_coordinate(e, "lat") for e in nodes]
        ) + encode_delta_field(9, [scale_coordinate(e, "lon") for e in nodes])
        string_ids = [
            sid
            for e in nodes
            for sid in [
                *(intern_string(text) for tag in e["tags"].items() for text in tag),
                0,
            ]
        ]
        return encode_bytes_field(
            2, data + packed(10, string_ids if any(string_ids) else [])
        )

    def encode_way(e):
        return encode_bytes_field(
            3,
            number(1, e["way_id"])
            + encode_tags_and_info(e)
            + encode_delta_field(8, e["refs"]),
        )

    def encode_relation(e):
        members = packed(8, [intern_string(m["role"]) for m in e["members"]])
        members += encode_delta_field(9, [m["ref"] for m in e["members"]])
        members += packed(10, ["nwr".index(m["type"][0]) for m in e["members"]])
        return encode_bytes_field(
            4, number(1, e["relation_id"]) + encode_tags_and_info(e) + members
        )

    nodes, ways, relations = (
        [e for e in elements if f"{k}_id" in e] for k in ("node", "way", "relation")
    )
    groups = [
        (
            encode_dense_nodes(nodes)
            if dense and nodes
            else b"".join(map(encode_node, nodes))
        ),
        b"".join(map(encode_way, ways)),
        b"".join(map(encode_relation, relations)),
    ]
    data = encode_bytes_field(
        1, b"".join(encode_bytes_field(1, text.encode()) for text in string_table)
    )
    data += b"".join(encode_bytes_field(2, group) for group in groups if group)
    data += (
        number(17, granularity)
        + number(18, time_unit)
        + number(19, offsets[1])
        + number(20, offsets[0])
    )
    return encode_file_block("OSMData", data, compress)

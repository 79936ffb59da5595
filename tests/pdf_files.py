"""Builders for synthetic test PDFs, and a slow reference parser for the simple PDFs in the datasets."""

import codecs
import re
import zlib

PLAIN_FONT = b"<</Type/Font/Subtype/Type1/BaseFont/Courier/Encoding/WinAnsiEncoding>>"
COMPOSITE_FONT = b"<</Type/Font/Subtype/Type0/Encoding/Identity-H/ToUnicode 92 0 R>>"
CHARACTER_MAP = b"""begincmap 1 begincodespacerange <0000> <FFFF> endcodespacerange
5 beginbfchar <0001> <003F> <0001> <0066006C> <0002> <D83CDF3F> <0003> <0020> <0004> <D83C> endbfchar
2 beginbfrange <0100> <0119> <0061> <0200> <0201> [<00e9> <004F004B>] endbfrange endcmap"""


def stream(data, deflate=False, entries=b""):
    data, filter_entry = (
        (zlib.compress(data), b"/Filter/FlateDecode") if deflate else (data, b"")
    )
    return b"<</Length %d%s%s>>\nstream\n%s\nendstream" % (
        len(data),
        filter_entry,
        entries,
        data,
    )


def build_page_objects(*contents, deflate=False):
    """Build PDF objects for pages that are listed in reverse object order and inherit the fonts /F1 and /F2."""
    object_ids = [3 + 2 * page for page in reversed(range(len(contents)))]
    kids = b" ".join(b"%d 0 R" % object_id for object_id in object_ids)
    objects = {
        1: b"<</Type/Catalog/Pages 2 0 R>>",
        2: b"<</Type/Pages/Count %d/Kids[%s]/Resources<</Font<</F1 90 0 R/F2 91 0 R>>>>>>"
        % (len(contents), kids),
        90: PLAIN_FONT,
        91: COMPOSITE_FONT,
        92: stream(CHARACTER_MAP, deflate),
    }
    for object_id, content in zip(object_ids, contents):
        objects[object_id] = b"<</Type/Page/Parent 2 0 R/Contents %d 0 R>>" % (
            object_id + 1
        )
        objects[object_id + 1] = stream(b"/F1 8 Tf " + content, deflate)
    return objects


def assemble_pdf(objects, earlier=b"%PDF-1.4\n%\xe2\xe3\n"):
    """Serialize objects as a new PDF, or as an incremental update to `earlier`. Objects set to None are omitted."""
    data, xref_table = earlier, b"xref\n"
    for object_id, body in sorted(objects.items()):
        if body is not None:
            xref_table += b"%d 1\n%010d 00000 n \n" % (object_id, len(data))
            data += b"%d 0 obj\n%s\nendobj\n" % (object_id, body)
    return (
        data
        + xref_table
        + b"trailer\n<</Root 1 0 R>>\nstartxref\n%d\n%%%%EOF\n" % len(data)
    )


def make_pdf(*contents, deflate=False):
    return assemble_pdf(build_page_objects(*contents, deflate=deflate))


def reference_page_texts(data):
    """Return the text of each page, or None if the PDF is corrupt.

    Only supports files with a flat page tree that draw each line in a single operation.
    """
    if not data.startswith(b"%PDF-") or not data.rstrip(b"\0\t\n\f\r ").endswith(
        b"%%EOF"
    ):
        return None
    objects, streams, position = {}, {}, 0
    while header := re.compile(rb"(\d+) 0 obj\n(<<.*>>)\n(stream\n)?").search(
        data, position
    ):
        size = int(re.search(rb"/Length (\d+)", header[2])[1]) if header[3] else 0
        objects[header[1]], position = header[2], header.end() + size
        streams[header[1]] = data[header.end() : position]

    def find_references(entries, name):
        return re.findall(
            rb"(\d+) 0 R", b"".join(re.findall(rb"/%s([^/>]*)" % name, entries))
        )

    def decode_streams(entries, name):
        stream_ids = find_references(entries, name)
        return b"\n".join(
            (
                zlib.decompress(streams[stream_id])
                if b"Flate" in objects[stream_id]
                else streams[stream_id]
            )
            for stream_id in stream_ids
        )

    def extract_page_text(page):
        fonts = re.findall(rb"(/F\d+) (\d+) 0 R", page)
        cmaps = {
            name: _parse_character_map(decode_streams(objects[object_id], b"ToUnicode"))
            for name, object_id in fonts
        }
        return "\n".join(
            _extract_lines(decode_streams(page, b"Contents"), cmaps)
        ).rstrip("\n")

    try:
        page_tree = next(entries for entries in objects.values() if b"/Kids" in entries)
        return [
            extract_page_text(objects[object_id])
            for object_id in find_references(page_tree, b"Kids")
        ]
    except (KeyError, zlib.error):
        return None


def _parse_character_map(cmap_data):
    cmap = {}
    definitions = cmap_data.decode().partition("endcodespacerange")[2]
    for low, high, target in re.findall(r"<(\w+)> (?:<(\w+)> )?<(\w+)>\n", definitions):
        text = bytes.fromhex(target).decode("utf-16-be")
        for offset, code in enumerate(range(int(low, 16), int(high or low, 16) + 1)):
            cmap[b"%04X" % code] = text[:-1] + chr(ord(text[-1]) + offset)
    return cmap


def _extract_lines(content, cmaps):
    line, cmap = "", None
    for font, literal, hex_digits, show_operator in re.findall(
        rb"(/F\d+)|\(((?:\\.|[^\\)])*)\)|<(\w*)>|(T[jJ])", content
    ):
        cmap = cmaps[font] if font else cmap
        line += codecs.escape_decode(re.sub(rb"\\([()])|(\\.)", rb"\1\2", literal))[
            0
        ].decode("cp1252")
        line += "".join(cmap[code] for code in re.findall(rb"....", hex_digits))
        if show_operator:
            yield line
            line = ""

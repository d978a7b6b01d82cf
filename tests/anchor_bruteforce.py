"""A brute-force anchor reader on Python's html.parser, to check the Spark job."""

from __future__ import annotations

from html.parser import HTMLParser


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[list] = []
        self.open: list[list] = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            values = dict(attrs)
            entry = [values.get("href"), []]
            if "href" in values:
                self.found.append(entry)
            self.open.append(entry)

    def handle_endtag(self, tag):
        if tag == "a" and self.open:
            self.open.pop()

    def handle_data(self, data):
        for entry in self.open:
            entry[1].append(data)


def anchors(html: str) -> list[tuple[str, str]]:
    parser = _Anchors()
    parser.feed(html)
    parser.close()
    out = []
    for href, pieces in parser.found:
        text = "".join(p.strip() for p in pieces if p.strip())
        out.append((href if href is not None else "", text))
    return out

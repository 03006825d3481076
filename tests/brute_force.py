"""Naive reference implementations, built on the standard library and NumPy, for logic that SQL cannot express."""

import gzip
import hashlib
import io
import zlib
from collections import defaultdict, deque
from datetime import datetime
from html.parser import HTMLParser
from http.client import HTTPException, HTTPResponse, parse_headers
from types import SimpleNamespace

import numpy as np


def hrefs(page: str) -> list[str]:
    links = []

    class AnchorParser(HTMLParser):
        def handle_starttag(self, tag, attrs):
            if tag == "a" and "href" in dict(attrs):
                links.append(dict(attrs)["href"] or "")

    AnchorParser().feed(page)
    return links


def parse_warc_records(content: bytes | None) -> list[SimpleNamespace]:
    records, remaining = [], content or b""
    while remaining:
        if content.startswith(b"\x1f\x8b"):
            decompressor = zlib.decompressobj(31)
            try:
                record = _read_record(io.BytesIO(decompressor.decompress(remaining)))
            except zlib.error:
                break
            record = record if decompressor.eof else None
            remaining = decompressor.unused_data
        else:
            stream = io.BytesIO(remaining)
            record = _read_record(stream)
            remaining = stream.read()
        if record is None:
            break
        records.append(
            SimpleNamespace(
                **record, position=len(records) + 1, end=len(content) - len(remaining)
            )
        )
    return records


def _read_record(stream: io.BytesIO) -> dict | None:
    if not stream.readline().startswith(b"WARC/"):
        return None
    headers = {
        name.lower(): value.encode("latin-1").decode().strip()
        for name, value in parse_headers(stream).items()
    }
    block = stream.read(int(headers.get("content-length") or 0))
    if stream.read(4) != b"\r\n\r\n":
        return None
    try:
        timestamp = datetime.strptime(
            headers.get("warc-date", ""), "%Y-%m-%dT%H:%M:%SZ"
        )
    except ValueError:
        timestamp = None
    record_type = headers.get("warc-type")
    uri = headers.get("warc-target-uri")
    return {
        "kind": record_type,
        "uri": uri,
        "time": timestamp,
        "block": block,
        "md5": hashlib.md5(block).hexdigest(),
    }


def parse_html_response(record: SimpleNamespace) -> tuple[str, str] | None:
    """Return a record's content type and decoded text, or None if it is not a valid HTML response."""
    response = HTTPResponse(
        SimpleNamespace(makefile=lambda _: io.BytesIO(record.block))
    )
    try:
        response.begin()
        body = response.read()
        if response.getheader("Content-Encoding") == "gzip":
            body = gzip.decompress(body)
    except (HTTPException, OSError, EOFError):
        return None
    content_type = response.getheader("Content-Type", "").strip()
    if record.kind == "response" and content_type.startswith("text/html"):
        return content_type, body.decode("utf-8", "ignore")
    return None


class Graph:
    def __init__(self, edges):
        self.edges = {(source, target) for source, target in edges if source != target}
        self.nodes = sorted({node for edge in self.edges for node in edge})
        self.targets = defaultdict(set)
        for source, target in self.edges:
            self.targets[source].add(target)

    def distances_from(self, start) -> dict:
        distances, queue = {start: 0}, deque([start])
        while queue:
            node = queue.popleft()
            for target in self.targets[node].difference(distances):
                distances[target] = distances[node] + 1
                queue.append(target)
        return distances

    def strong_components(self) -> dict:
        reachable = {node: self.distances_from(node) for node in self.nodes}
        return {
            node: {other for other in reachable[node] if node in reachable[other]}
            for node in self.nodes
        }

    def undirected(self) -> "Graph":
        return Graph(self.edges | {(target, source) for source, target in self.edges})

    def adjacency(self) -> np.ndarray:
        return np.array(
            [
                [target in self.targets[source] for target in self.nodes]
                for source in self.nodes
            ],
            float,
        )

    def pagerank(self, discounts: dict | None = None) -> dict:
        num_nodes = len(self.nodes)
        transition_matrix = self.adjacency()
        transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
        transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
        discount_vector = np.array(
            [[(discounts or {}).get(node, 0)] for node in self.nodes]
        )
        transition_matrix = (
            transition_matrix * (1 - discount_vector) + discount_vector / num_nodes
        )
        ranks = np.linalg.solve(
            np.eye(num_nodes) - 0.85 * transition_matrix.T,
            np.full(num_nodes, 0.15 / num_nodes),
        )
        return dict(zip(self.nodes, ranks, strict=True))

    def hubs_and_authorities(self, iterations: int) -> list[tuple]:
        adjacency = self.adjacency()
        hubs = np.ones(len(self.nodes))
        for _ in range(iterations):
            authorities = adjacency.T @ hubs
            authorities /= authorities.sum()
            hubs = adjacency @ authorities
            hubs /= hubs.sum()
        return list(zip(self.nodes, hubs.tolist(), authorities.tolist(), strict=True))

    def harmonic_centrality(self) -> dict:
        centrality = dict.fromkeys(self.nodes, 0.0)
        for start in self.nodes:
            for node, distance in self.distances_from(start).items():
                centrality[node] += 1 / distance if distance else 0
        return centrality

    def modularity(self, community_by_node: dict) -> float:
        volumes = defaultdict(int)
        for edge in self.edges:
            for node in edge:
                volumes[community_by_node[node]] += 1
        num_internal_edges = sum(
            community_by_node[source] == community_by_node[target]
            for source, target in self.edges
        )
        return num_internal_edges / len(self.edges) - sum(
            (volume / 2 / len(self.edges)) ** 2 for volume in volumes.values()
        )

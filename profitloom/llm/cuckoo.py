"""A cuckoo filter, and an exact content index that uses it as a prefilter.

See Fan et al., "Cuckoo Filter: Practically Better Than Bloom" (2014).
"""

from dataclasses import dataclass

_SLOTS_PER_BUCKET = 4
_MAX_KICKS = 250
_TAG_HASH_MULTIPLIER = 0x5BD1E995


class CuckooFilter:
    """An approximate membership filter for digests, with deletion and no false negatives.

    A digest is stored as a 16-bit tag (fingerprint) in one of two four-slot buckets. Digests must
    be uniformly random and at least 10 bytes long, and the bucket count must be a power of two.
    """

    def __init__(self, buckets: int) -> None:
        self.buckets = buckets
        self._slots = memoryview(bytearray(2 * _SLOTS_PER_BUCKET * buckets)).cast("H")

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        tag = int.from_bytes(digest[8:10]) or 1
        primary = int.from_bytes(digest[:8]) % self.buckets
        return tag, primary, self._other(primary, tag)

    def _other(self, bucket: int, tag: int) -> int:
        return (bucket ^ tag * _TAG_HASH_MULTIPLIER) % self.buckets

    def _tags(self, bucket: int) -> list[int]:
        return self._slots[
            bucket * _SLOTS_PER_BUCKET : (bucket + 1) * _SLOTS_PER_BUCKET
        ].tolist()

    def _replace(self, bucket: int, old_tag: int, new_tag: int) -> bool:
        tags = self._tags(bucket)
        if old_tag in tags:
            self._slots[bucket * _SLOTS_PER_BUCKET + tags.index(old_tag)] = new_tag
        return old_tag in tags

    def __contains__(self, digest: bytes) -> bool:
        tag, primary, alternate = self._places(digest)
        return tag in self._tags(primary) or tag in self._tags(alternate)

    def add(self, digest: bytes) -> bool:
        """Insert a digest. Return False on overflow, which loses a tag and requires a rebuild."""
        tag, primary, bucket = self._places(digest)
        if self._replace(primary, 0, tag):
            return True
        for kick in range(_MAX_KICKS):
            if self._replace(bucket, 0, tag):
                return True
            slot = bucket * _SLOTS_PER_BUCKET + (tag + kick) % _SLOTS_PER_BUCKET
            tag, self._slots[slot] = self._slots[slot], tag
            bucket = self._other(bucket, tag)
        return False

    def remove(self, digest: bytes) -> None:
        """Remove a previously added digest."""
        tag, primary, alternate = self._places(digest)
        if not self._replace(primary, tag, 0):
            self._replace(alternate, tag, 0)


@dataclass(eq=False)
class ContentEntry:
    """A distinct content value and the number of live documents that reference it."""

    digest: bytes
    content: bytes
    holders: int = 0


class ContentIndex:
    """A reference-counted index of the content of live documents.

    The filter short-circuits lookups of unseen content. Hits are verified byte by byte against the
    stored content, so neither false positives nor hash collisions can merge different texts.
    """

    def __init__(self, buckets: int = 64) -> None:
        self.filter = CuckooFilter(buckets)
        self._stored: dict[bytes, list[ContentEntry]] = {}

    def _bucket(self, digest: bytes) -> list[ContentEntry]:
        return self._stored.setdefault(digest[-2:], [])

    def find(self, digest: bytes, content: bytes) -> ContentEntry | None:
        """Return the entry for ``content``, or None if no live document references it."""
        if digest not in self.filter:
            return None
        return next(
            (entry for entry in self._bucket(digest) if entry.content == content), None
        )

    def insert(self, digest: bytes, content: bytes) -> ContentEntry:
        """Increment the reference count of ``content``, creating its entry if needed."""
        if (entry := self.find(digest, content)) is None:
            self._bucket(digest).append(entry := ContentEntry(digest, content))
            if not self.filter.add(digest):
                self._grow()
        entry.holders += 1
        return entry

    def delete(self, entry: ContentEntry) -> None:
        """Decrement the reference count, removing the digest and content when it reaches zero."""
        entry.holders -= 1
        if not entry.holders:
            self._bucket(entry.digest).remove(entry)
            self.filter.remove(entry.digest)

    def _grow(self) -> None:
        """Double the filter and rebuild it from the digests, since tags are too short to rehash."""
        digests = [entry.digest for bucket in self._stored.values() for entry in bucket]
        self.filter = CuckooFilter(2 * self.filter.buckets)
        if not all(map(self.filter.add, digests)):
            self._grow()

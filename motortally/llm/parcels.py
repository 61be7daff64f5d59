"""Shuffle many small NumPy records between numbered senders and receivers as compressed rows.

The overhead of a Spark row exceeds the size of a five-byte record, so records are batched into
messages. An all-to-all exchange among n partitions would need n^2 messages. Above
``DIRECT_PARTIES``, the shuffle therefore takes two hops: partitions form about sqrt(n) groups, with
one relay per pair of groups. A sender writes one message to each of its group's relays, and a
relay writes one to each receiver in the destination group.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from motortally.llm.batches import lengths_to_offsets, concat_ranges, find_run_starts

PARCELS = "sender INT, receiver INT, count LONG, payload BINARY"
DIRECT_PARTIES = 8192

_NUMBER = np.dtype("<u4")


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes messages among ``parties`` partitions.

    ``district`` is the group size; 1 means that messages are sent directly, without relays.
    """

    parties: int
    district: int

    @classmethod
    def among(cls, num_partitions: int) -> ShuffleRouter:
        return cls(
            num_partitions,
            (
                1
                if num_partitions <= DIRECT_PARTIES
                else math.isqrt(num_partitions - 1) + 1
            ),
        )

    @property
    def has_relays(self) -> bool:
        return self.district > 1

    def send(self, sender: int, receivers: np.ndarray, records: np.ndarray) -> pa.Table:
        """Serialize records into messages for their first hop. ``receivers`` must be sorted."""
        if not self.has_relays:
            return _serialize_messages(sender, receivers, records)
        num_groups = -(-self.parties // self.district)
        relays = (
            sender // self.district * num_groups
            + receivers.astype(np.int64) // self.district
        )
        return _serialize_messages(sender, relays, records, receivers.astype(_NUMBER))

    def relay(self, messages: pa.Table, record_bytes: int) -> pa.Table:
        """Regroup one relay's messages by receiver, tagging each record with its original sender."""
        senders, records, receivers = _deserialize_messages(
            messages, np.dtype(f"V{record_bytes}"), _NUMBER
        )
        order = np.argsort(receivers, kind="stable")
        return _serialize_messages(
            senders[0], receivers[order], records[order], senders[order].astype(_NUMBER)
        )

    def open(self, messages: pa.Table, dtype: np.dtype) -> ReceivedMessages:
        receiver = messages["receiver"][0].as_py() if len(messages) else None
        if self.has_relays:
            _, records, senders = _deserialize_messages(messages, dtype, _NUMBER)
            return ReceivedMessages(receiver, senders, records)
        return ReceivedMessages(receiver, *_deserialize_messages(messages, dtype))


@dataclass(frozen=True)
class ReceivedMessages:
    """One receiver's records (``items``), ordered by sender and then by send order."""

    receiver: int | None
    senders: np.ndarray
    items: np.ndarray

    def places(self) -> np.ndarray:
        """Return each record's index among the records from the same sender."""
        run_starts = find_run_starts(self.senders)
        return concat_ranges(
            np.zeros_like(run_starts), np.diff(np.append(run_starts, len(self.senders)))
        )


def _serialize_messages(
    sender: int, receivers: np.ndarray, *columns: np.ndarray
) -> pa.Table:
    codec = pa.Codec("zstd", compression_level=3)
    starts = find_run_starts(receivers)
    ends = np.append(starts[1:], len(receivers))[: len(starts)]
    payloads = [
        codec.compress(
            b"".join(column[start:end].tobytes() for column in columns), asbytes=True
        )
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return pa.table(
        {
            "sender": np.full(len(starts), sender, np.int32),
            "receiver": receivers[starts].astype(np.int32),
            "count": ends - starts,
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def _deserialize_messages(messages: pa.Table, *dtypes: np.dtype) -> list[np.ndarray]:
    """Return the message sender of each record, followed by one array per payload column."""
    messages = messages.sort_by("sender")
    codec = pa.Codec("zstd")
    counts = messages["count"].to_numpy()
    item_sizes = [dtype.itemsize for dtype in dtypes]
    offsets = lengths_to_offsets(counts).tolist()
    columns = [np.empty(offsets[-1] * size, np.uint8) for size in item_sizes]
    for payload, start, end in zip(messages["payload"], offsets, offsets[1:]):
        count = end - start
        buffer = np.frombuffer(
            codec.decompress(payload.as_buffer(), count * sum(item_sizes)), np.uint8
        )
        for column, size in zip(columns, item_sizes):
            column[start * size : end * size] = buffer[: count * size]
            buffer = buffer[count * size :]
    senders = np.repeat(messages["sender"].to_numpy(), counts)
    return [senders, *(column.view(dtype) for column, dtype in zip(columns, dtypes))]

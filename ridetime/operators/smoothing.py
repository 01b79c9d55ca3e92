"""Estimate bus positions and speeds from noisy, irregularly sampled reports.

Spark partitions the tracks into overlapping time slices and sorts them. Each task streams through
its rows, splits each slice into *segments* at long reporting gaps, and runs a constant-velocity
Kalman smoother vectorised across many segments.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridetime.config import MotionRules
from ridetime.functions.geo import METRES_PER_DEGREE
from ridetime.functions.instants import to_micros
from ridetime.operators.sequences import IS_OWN_ROW, SLICE, slice_with_overlap
from ridetime.schemas import POSITION_KEY, TRACK_KEY

_ROWS_AT_ONCE = 100_000
# Prior for a segment's initial state: anywhere within 100 km, at up to about 10 m/s.
_PRIOR_PLACE_VARIANCE = 1e10
_PRIOR_VELOCITY_VARIANCE = 100.0

_ESTIMATES_SCHEMA = (
    "line string, direction int, vehicle string, micros bigint, lat double, lon double, "
    "smooth_lat double, smooth_lon double, speed_kmh double, heading_deg double, is_outlier boolean"
)


@dataclass(frozen=True)
class NoiseModel:
    """Measurement and process noise parameters for the Kalman smoother."""

    gps_error_m: float = 10.0
    # Process noise: velocity variance added per second (m^2/s^3), at cruising speed and above.
    manoeuvre: float = 0.1
    cruising_mps: float = 5.0
    # Outlier threshold for a report's leave-one-out residual, in standard deviations.
    outlier_sigmas: float = 8.0


def smooth_tracks(
    positions: DataFrame,
    noise: NoiseModel = NoiseModel(),
    rules: MotionRules = MotionRules(),
) -> DataFrame:
    """Return each position with ``smooth_lat``, ``smooth_lon``, ``speed_kmh`` and ``heading_deg``.

    An outlier (``is_outlier``) is estimated from its neighbours only. A position with no neighbour
    within ``rules.max_step``, or without a vehicle id, keeps its coordinates and has a null speed.
    """
    max_gap_micros = to_micros(rules.max_step)

    def smooth_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, row_numbers in _iter_complete_segments(batches, max_gap_micros):
            yield from _estimate_positions(table, row_numbers, noise).to_batches()

    estimates = (
        slice_with_overlap(positions, "position_at", rules.max_step, rules.max_step)
        .select(
            *TRACK_KEY,
            F.unix_micros("position_at").alias("micros"),
            "lat",
            "lon",
            SLICE,
            IS_OWN_ROW,
        )
        .repartition(SLICE, *TRACK_KEY)
        .sortWithinPartitions("vehicle", SLICE, "line", "direction", "micros")
        .mapInArrow(smooth_partition, _ESTIMATES_SCHEMA)
    )
    position_at = F.timestamp_micros("micros")
    return estimates.withColumn("micros", position_at).withColumnRenamed(
        "micros", "position_at"
    )


def as_positions(smoothed_df: DataFrame) -> DataFrame:
    """Convert the output of :func:`smooth_tracks` to positions for use by other operators."""
    return smoothed_df.select(
        *POSITION_KEY, *[F.col(f"smooth_{c}").alias(c) for c in ("lat", "lon")]
    )


def _iter_complete_segments(
    batches: Iterator[pa.RecordBatch], max_gap_micros: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield sorted rows in chunks of whole segments, with their :func:`_segment_row_numbers`."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ROWS_AT_ONCE:
            table = pa.Table.from_batches(buffer)
            row_numbers = _segment_row_numbers(table, max_gap_micros)
            last_segment_start = len(table) - 1 - row_numbers[-1]
            if last_segment_start:
                yield table.slice(0, last_segment_start), row_numbers[
                    :last_segment_start
                ]
            buffer = table.slice(last_segment_start).to_batches()
    if buffer:
        table = pa.Table.from_batches(buffer)
        yield table, _segment_row_numbers(table, max_gap_micros)


def _segment_row_numbers(table: pa.Table, max_gap_micros: int) -> np.ndarray:
    """Return each row's zero-based row number within its segment."""
    same_segment = table["vehicle"].is_valid().to_numpy()[1:]
    same_segment = same_segment & (
        np.diff(table["micros"].to_numpy()) <= max_gap_micros
    )
    for name in (SLICE, *TRACK_KEY):
        codes = (
            table[name]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
            .indices
        )
        same_segment &= np.diff(codes.to_numpy()) == 0
    row_idx = np.arange(len(table))
    start_idx = np.maximum.accumulate(
        np.where(np.append(False, same_segment), 0, row_idx)
    )
    return row_idx - start_idx


def _estimate_positions(
    table: pa.Table, row_numbers: np.ndarray, noise: NoiseModel
) -> pa.Table:
    micros, lat, lon = (table[name].to_numpy() for name in ("micros", "lat", "lon"))
    start_idx = np.arange(len(table)) - row_numbers
    east_scale = np.cos(np.radians(lat[start_idx]))
    measurements = METRES_PER_DEGREE * (
        lat - lat[start_idx] + 1j * east_scale * (lon - lon[start_idx])
    )
    seconds_to_next = (
        np.where(np.roll(row_numbers, -1) > 0, np.roll(micros, -1) - micros, 0) / 1e6
    )

    segments = _TrackSegments(row_numbers, measurements, seconds_to_next, noise)
    segments.estimate()
    is_isolated = ~segments.has_company()
    estimates = {
        **{name: table[name] for name in (*TRACK_KEY, "micros", "lat", "lon")},
        "smooth_lat": lat[start_idx] + segments.place.real / METRES_PER_DEGREE,
        "smooth_lon": lon[start_idx]
        + segments.place.imag / METRES_PER_DEGREE / east_scale,
        "speed_kmh": pa.array(np.abs(segments.velocity) * 3.6, mask=is_isolated),
        "heading_deg": pa.array(
            np.angle(segments.velocity, deg=True) % 360, mask=is_isolated
        ),
        "is_outlier": ~segments.trusted,
    }
    return pa.table(estimates).filter(table[IS_OWN_ROW])


class _TrackSegments:
    """Smoother state for concatenated track segments, with one entry per report in every array.

    Positions (``place``) and velocities are complex: the real part is north and the imaginary part
    is east. Positions are in metres from the segment's first report. ``piece`` is the segment id
    and ``step`` is the row number within the segment.
    """

    def __init__(
        self,
        row_numbers: np.ndarray,
        measurements: np.ndarray,
        seconds_to_next: np.ndarray,
        noise: NoiseModel,
    ):
        self.step = row_numbers
        self.reported = measurements
        self.to_next = seconds_to_next
        self.noise = noise
        self.piece = np.cumsum(row_numbers == 0) - 1
        self.trusted = np.ones(len(row_numbers), bool)
        self.manoeuvre = np.full(len(row_numbers), noise.manoeuvre)
        self.place, self.velocity = np.zeros((2, len(row_numbers)), complex)
        # Leave-one-out residual of each report, in standard deviations.
        self.surprise = np.zeros(len(row_numbers))

    def has_company(self) -> np.ndarray:
        """Return whether each report's segment has more than one inlier."""
        return np.bincount(self.piece, self.trusted)[self.piece] > 1

    def estimate(self) -> None:
        """Compute ``place``, ``velocity`` and the ``trusted`` inlier mask."""
        sorted_idx = np.lexsort((-np.bincount(self.piece)[self.piece], self.step))
        self._smooth(sorted_idx)
        threshold = self.noise.outlier_sigmas
        while len(
            candidates := np.flatnonzero(
                (self.surprise > threshold) & self.has_company()
            )
        ):
            # Outliers inflate nearby residuals, so each pass rejects only the worst per segment.
            outlier_scores = self.surprise[candidates] * self._remoteness(candidates)
            ranked_candidates = candidates[np.argsort(-outlier_scores, kind="stable")]
            affected_segments, worst_idx = np.unique(
                self.piece[ranked_candidates], return_index=True
            )
            self.trusted[ranked_candidates[worst_idx]] = False
            self._smooth(sorted_idx[np.isin(self.piece[sorted_idx], affected_segments)])

        # A near-stationary bus barely accelerates, so lower its process noise to smooth it more.
        displacement_m = (
            np.abs(np.roll(self.place, -1) - self.place) - 4 * self.noise.gps_error_m
        )
        speed = np.maximum(displacement_m, 0) / np.maximum(self.to_next, 1e-6)
        self.manoeuvre *= np.clip(speed / self.noise.cruising_mps, 1e-5, 1)
        self._smooth(sorted_idx)

    def _remoteness(self, row_idx: np.ndarray) -> np.ndarray:
        """Return the median distance to neighbouring reports in the segment, plus the GPS error.

        A valid report between two outliers has a larger residual than they do, but a much smaller
        median distance.
        """
        unclipped_idx = row_idx[:, None] + [-3, -2, -1, 1, 2, 3]
        neighbour_idx = unclipped_idx.clip(0, len(self.step) - 1)
        is_valid = (neighbour_idx == unclipped_idx) & (
            self.piece[neighbour_idx] == self.piece[row_idx, None]
        )
        distances = np.abs(self.reported[neighbour_idx] - self.reported[row_idx, None])
        return (
            np.nanmedian(np.where(is_valid, distances, np.nan), axis=1)
            + self.noise.gps_error_m
        )

    def _smooth(self, row_idx: np.ndarray) -> None:
        """Smooth the segments in ``row_idx``, given in step order with the longest segment first.

        Implements the forward and backward recursions of Durbin and Koopman, "Time Series Analysis
        by State Space Methods" (2012), chapter 4, in their notation: ``p`` is the state covariance,
        ``k`` the Kalman gain, ``r`` the weighted sum of later innovations and ``n`` its variance.
        """
        counts = np.bincount(self.step[row_idx], minlength=1)
        x, v, r0, r1 = np.zeros((4, counts[0]), complex)
        p01, n00, n01, n11 = np.zeros((4, counts[0]))
        p00, p11 = p01 + _PRIOR_PLACE_VARIANCE, p01 + _PRIOR_VELOCITY_VARIANCE

        forward_states = []
        for start, end in pairwise([0, *np.cumsum(counts)]):
            idx = row_idx[start:end]
            x, v, p00, p01, p11 = (
                values[: len(idx)] for values in (x, v, p00, p01, p11)
            )
            dt = self.to_next[idx]
            innovation = self.reported[idx] - x
            precision = self.trusted[idx] / (p00 + self.noise.gps_error_m**2)
            k0 = (p00 + dt * p01) * precision
            k1 = p01 * precision
            forward_states.append(
                (idx, dt, x, v, p00, p01, p11, innovation, precision, k0, k1)
            )
            process_var = self.manoeuvre[idx] * dt
            x, v = x + dt * v + k0 * innovation, v + k1 * innovation
            p00, p01, p11 = (
                (p00 + dt * p01) * (1 - k0)
                + (p01 + dt * p11 + process_var * dt / 3) * dt,
                p01 * (1 - k0) + (p11 + process_var / 2) * dt,
                p11 - p01 * k1 + process_var,
            )

        backward_state = r0, r1, n00, n01, n11
        for idx, dt, x, v, p00, p01, p11, innovation, precision, k0, k1 in reversed(
            forward_states
        ):
            r0, r1, n00, n01, n11 = (values[: len(idx)] for values in backward_state)
            error = precision * innovation - k0 * r0 - k1 * r1
            variance = precision + k0 * k0 * n00 + 2 * k0 * k1 * n01 + k1 * k1 * n11
            r0[:], r1[:] = r0 + error, r1 + dt * r0
            n00[:], n01[:], n11[:] = (
                variance + n00 - 2 * (k0 * n00 + k1 * n01),
                (1 - k0) * (dt * n00 + n01) - k1 * (dt * n01 + n11),
                (dt * n00 + 2 * n01) * dt + n11,
            )
            self.place[idx], self.velocity[idx] = (
                x + p00 * r0 + p01 * r1,
                v + p01 * r0 + p11 * r1,
            )
            self.surprise[idx] = np.abs(error) / np.sqrt(np.maximum(variance, 1e-30))
        self.surprise *= self.trusted

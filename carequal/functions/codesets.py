"""ICD code sets used by the measures.

Matching is on whole codes after upper-casing and removing trailing spaces,
never on prefixes.  The sets do not overlap.
"""

from __future__ import annotations

# Depression diagnoses that, with an elevated score on the same visit, start an episode.
DEPRESSION = (
    "F32.0", "F32.1", "F32.2", "F32.3", "F32.4", "F32.5", "F32.9",
    "F33.0", "F33.1", "F33.2", "F33.3", "F33.40", "F33.41", "F33.42", "F33.9",
    "F34.1",
    "296.20", "296.21", "296.22", "296.23", "296.24", "296.25", "296.26",
    "296.30", "296.31", "296.32", "296.33", "296.34", "296.35", "296.36",
    "300.4",
)

# Bipolar disorders, a standing problem that excludes a patient.
BIPOLAR = (
    "F30.10", "F30.11", "F30.12", "F30.13", "F30.2", "F30.3", "F30.4", "F30.8", "F30.9",
    "F31.0", "F31.10", "F31.11", "F31.12", "F31.13", "F31.2",
    "F31.30", "F31.31", "F31.32", "F31.4", "F31.5",
    "F31.60", "F31.61", "F31.62", "F31.63", "F31.64",
    "F31.70", "F31.71", "F31.72", "F31.73", "F31.74", "F31.75", "F31.76", "F31.77", "F31.78",
    "F31.81", "F31.89", "F31.9",
)

# Personality, psychotic and developmental disorders, a standing problem that excludes a patient.
PERSONALITY = (
    "F20.0", "F20.1", "F20.2", "F20.3", "F20.5", "F20.81", "F20.89", "F20.9",
    "F21", "F23", "F25.0", "F25.1", "F25.8", "F25.9", "F28", "F29", "F34.0",
    "F60.3", "F60.4", "F68.10", "F68.11", "F68.12", "F68.13",
    "F84.0", "F84.3", "F84.8", "F84.9",
    "295.00", "295.01", "295.02", "295.03", "295.04", "295.05",
    "295.10", "295.11", "295.12", "295.13", "295.14", "295.15",
    "295.20", "295.21", "295.22", "295.23", "295.24", "295.25",
    "295.30", "295.31", "295.32", "295.33", "295.34", "295.35",
    "295.40", "295.41", "295.42", "295.43", "295.44", "295.45",
    "295.50", "295.51", "295.52", "295.53", "295.54", "295.55",
    "295.60", "295.61", "295.62", "295.63", "295.64", "295.65",
    "295.70", "295.71", "295.72", "295.73", "295.74", "295.75",
    "295.80", "295.81", "295.82", "295.83", "295.84", "295.85",
    "295.90", "295.91", "295.92", "295.93", "295.94", "295.95",
    "298.0", "298.1", "298.4", "298.8", "298.9",
    "299.00", "299.01", "299.10", "299.11", "299.80", "299.81", "299.90", "299.91",
    "301.13", "301.50", "301.51", "301.83",
)

# Palliative care encounter, found on claims.
PALLIATIVE = ("Z51.5",)

CODE_SETS: dict[str, tuple[str, ...]] = {
    "depression": DEPRESSION,
    "bipolar": BIPOLAR,
    "personality": PERSONALITY,
    "palliative": PALLIATIVE,
}

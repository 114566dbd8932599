"""defectscope: defect-arrival forecasting on Spark.

Reads a defect-tracking star schema (a defect fact table with a project and a
calendar dimension), lines closed projects up by the month of their first
defect, builds gap-free monthly defect counts and fits a bounded Rayleigh
curve ``k * t / sigma^2 * exp(-t^2 / (2 sigma^2))`` that estimates the peak
month ``sigma`` and the lifetime defect total ``k``.

Every step is a DataFrame transformation, so the same plan runs for one
pooled portfolio, for thousands of segments in one job, in batch or in
Structured Streaming.
"""

__version__ = "0.1.0"

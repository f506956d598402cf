"""Tables updated incrementally as claims arrive, from a file stream or in periodic deliveries.

Claims can arrive months late and must still be counted, so no job uses a watermark. Every job can be stopped at any
point and restarted on the same folder without losing or double-counting rows.
"""

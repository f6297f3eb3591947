"""Structured Streaming jobs. Each resumes from its checkpoint without losing or duplicating rows.

No job uses a watermark, because orders can arrive years late and must still be counted.
"""

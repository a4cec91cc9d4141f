"""Streaming jobs. Each processes the data that has arrived since its last run and returns its output table.

Changes can arrive days late and must never be dropped, so a watermark cannot safely expire their state.
Change history is therefore stored in tables, which can exceed executor capacity, rather than in the state store.
"""

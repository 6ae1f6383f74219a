"""Apply change data capture (CDC) feeds to a snapshot.

Edits can be late, out of order or duplicated. For each record, the highest ``edit_id`` takes
precedence: a delete removes the record, and any other edit upserts the full row.
"""

"""Jobs that combine the three related tables of the ticket sample.

A ticket is one itinerary, a market record is one direction of it, and a coupon is one flight leg.
Rows with the same key are duplicates and are counted once unless a job documents otherwise.
"""

"""adlens: Spark jobs for mobile ad-serving logs.

Raw log text is parsed into typed events; reports count traffic, bids,
impressions, clicks and spend by region, app, channel and time; events are
enriched from app and business-area dictionaries and tagged, and the tags
are summed into per-device profiles. Every job is a composition of Spark
DataFrame operations, so Spark plans, distributes and optimises it.
"""

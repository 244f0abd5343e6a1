FROM staged_offers SEMI JOIN ${mergeable_days} USING (source, ds) WHERE ds = DATE '2020-10-01'

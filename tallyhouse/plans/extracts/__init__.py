"""Individual load steps exposed as standalone extracts for inspection and ad hoc work."""

SELECT * FROM ${flat_deliveries}

"""Standard sales, product, customer and lifetime-revenue reports over a warehouse."""

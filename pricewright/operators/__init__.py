"""DataFrame transformations for the pricing model, from cleaning to recommendations and audits."""

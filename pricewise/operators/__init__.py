"""DataFrame -> DataFrame operators of the pricing job."""

"""Graph analytics on the customer, rider and restaurant relationships derived from orders."""

SELECT order_id, customer_rating, is_rated FROM $fct_delivery

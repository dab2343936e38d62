-- The cities in which the service delivers, upper-cased.
SELECT ['DAVAO', 'CEBU', 'MANILA', 'QUEZON CITY', 'ILOILO', 'CAGAYAN DE ORO', 'ZAMBOANGA', 'BACOLOD']

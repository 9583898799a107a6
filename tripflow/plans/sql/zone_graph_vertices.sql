SELECT LocationID AS id, Borough, Zone, service_zone FROM zones

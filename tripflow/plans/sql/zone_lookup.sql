SELECT LocationID, Borough, Zone, service_zone FROM zones

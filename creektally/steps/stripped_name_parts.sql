SELECT objectid, first_part AS strFirstName, last_part AS strLastName FROM named

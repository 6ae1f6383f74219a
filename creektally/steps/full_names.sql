SELECT objectid, strFirstName, strLastName, observer_name AS strFullName FROM named
